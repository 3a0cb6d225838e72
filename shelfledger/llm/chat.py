"""Render conversations as training text that round-trips, using only DataFrame functions.

The grammar is ``record = begin turn*`` and ``turn = opener body closer``. Each turn is rendered,
parsed and compared with its source; on a mismatch, its body is escaped more aggressively until it
round-trips. This leaves ordinary text unchanged and prevents any text from injecting another turn.

Escaping inserts a backslash after the first character of a control string, as in ``<\\/s>``. The
control string then no longer occurs, so a tokenizer cannot mistake it for a special token either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.corpus import MAX_BROADCAST_KEYS, text_or_empty
from shelfledger.operators.joins import broadcast_if_small, semi_join, anti_join
from shelfledger.operators.ranking import running_totals
from shelfledger.sources.workspace import drop_materialized, materialize

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that defines the opening and closing markers for each role's turns.

    Unlisted roles use ``other_markers``, with the URL-encoded role name on the turn's first line.
    The loss mask covers the text of ``loss_role`` turns.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_markers: tuple[str, str] = ("[TURN]", "[/TURN]")
    loss_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        first_chars = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            is_prefix_of_other = (
                sum(other.startswith(control) for other in controls) > 1
            )
            if (
                len(control) < 2
                or is_prefix_of_other
                or not first_chars.isdisjoint(control[1:])
            ):
                raise ValueError(
                    f"The control string {control!r} could overlap another."
                )
        if (
            len(set(self._openers)) < len(self._openers)
            or self.loss_role not in self.markers
        ):
            raise ValueError(
                "Every role, and the loss role too, needs an opener of its own."
            )

    def format(self, turns: DataFrame, turns_per_record: int = 256) -> DataFrame:
        """Render records with ``conv_id``, ``part``, ``piece``, ``text`` and ``loss_spans``.

        ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are
        bucketed into parts of width ``turns_per_record``. If duplicate turn numbers push a part
        over that many rows, it is split into pieces numbered from 0. This caps the turns per record
        and keeps a very long conversation from overloading a single task. Each span gives a body's
        zero-based ``start`` and its ``length`` in code points. The job fails if a record does not
        round-trip.

        A null text or role is treated as empty. Null turn numbers sort last, in a null part; ties
        are broken by role and text, and duplicate rows are kept as repeated turns. Null ids form
        one conversation. Empty input produces no records.
        """
        source = F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        part = F.floor(F.col("turn") / turns_per_record).alias("part")
        sorted_turns = F.transform(
            F.array_sort(F.collect_list("source")), lambda turn: turn.dropFields("turn")
        )
        records = (
            _with_piece_numbers(
                turns.select("conv_id", part, source.alias("source")), turns_per_record
            )
            .groupBy("conv_id", "part", "piece")
            .agg(sorted_turns.alias("turns"))
            .withColumn(
                "rendered", F.transform("turns", lambda turn: self._settle(turn))
            )
            .withColumn(
                "text", F.concat(F.lit(self.begin), F.array_join("rendered", ""))
            )
        )
        verified = F.when(
            self.parse(F.col("text")) == F.col("turns"), F.col("text")
        ).otherwise(
            F.raise_error(
                F.concat_ws(" ", F.lit("No round trip for conversation"), "conv_id")
            )
        )
        spans = self._loss_spans(F.col("rendered")).alias("loss_spans")
        return records.select("conv_id", "part", "piece", verified.alias("text"), spans)

    def parse(self, record: Column) -> Column:
        """Parse a record into turns of ``role`` and ``text``, with null for each malformed segment.

        A turn runs from its opener to the next control string, which must be its closer.
        """
        turn_pattern = f"(?s)(?:{_control_string_pattern(self._openers)}).*?(?:{_control_string_pattern(self._controls)})|.+"
        content = F.substr(record, F.lit(len(self.begin) + 1))
        segments = F.regexp_extract_all(content, F.lit(turn_pattern), 0)
        turns = F.transform(segments, lambda segment: self._read_turn(segment))
        return F.when(record.startswith(self.begin), turns)

    def loss_texts(self, record: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span in a record's loss mask."""
        return F.transform(
            spans,
            lambda span: self._unescape(
                F.substr(record, span["start"] + 1, span["length"])
            ),
        )

    def digests(self, records: DataFrame) -> DataFrame:
        """Compute counts and checksums per conversation, using only the records' text and spans.

        ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
        ``loss_sha256`` hashes the unescaped text in the loss mask. Partial SHA-256 hashes cannot be
        merged, so unlike ``format`` this audit needs each conversation to fit in a single task.
        """
        parts = F.array_sort(
            F.collect_list(
                F.struct(F.col("part").isNull(), "part", "piece", "text", "loss_spans")
            )
        )
        turns = F.flatten(F.transform("parts", lambda part: self.parse(part.text)))
        loss_texts = F.transform(
            "parts", lambda part: self.loss_texts(part.text, part.loss_spans)
        )
        conversations = (
            records.groupBy("conv_id")
            .agg(parts.alias("parts"))
            .withColumns(
                {"turns": turns, "loss": F.array_join(F.flatten(loss_texts), "")}
            )
        )
        lines = F.transform(
            "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        )
        return conversations.select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length(F.array_join("parts.text", ""))
            .cast("bigint")
            .alias("formatted_chars"),
        )

    @property
    def _openers(self) -> list[str]:
        return [opener for opener, _ in (*self.markers.values(), self.other_markers)]

    @property
    def _controls(self) -> list[str]:
        pairs = (*self.markers.values(), self.other_markers)
        return sorted({self.begin, *[marker for pair in pairs for marker in pair]})

    def _settle(self, turn: Column) -> Column:
        """Render a turn with the lowest level of escaping that round-trips.

        Tries, in order: leaving the text unchanged, escaping its control strings, and also adding a
        backslash to anything that already looks like an escaped control string.
        """
        bodies = [
            turn["text"],
            self._escape(turn["text"], ""),
            self._escape(turn["text"], r"\\*"),
        ]
        attempts = [self._render(turn["role"], body) for body in bodies]
        return F.coalesce(
            *[
                F.when(
                    self.parse(F.concat(F.lit(self.begin), attempt)) == F.array(turn),
                    attempt,
                )
                for attempt in attempts
            ]
        )

    def _render(self, role: Column, body: Column) -> Column:
        def wrap(markers: tuple[str, str], *content: Column) -> Column:
            return F.concat(F.lit(markers[0]), *content, F.lit(markers[1]))

        cases = [
            F.when(role == name, wrap(pair, body))
            for name, pair in self.markers.items()
        ]
        fallback = wrap(self.other_markers, F.url_encode(role), F.lit("\n"), body)
        return F.coalesce(*cases, fallback)

    def _read_turn(self, segment: Column) -> Column:
        def try_parse(
            markers: tuple[str, str], role: Column, header_chars: Column
        ) -> Column:
            opener, closer = markers
            length = F.length(segment) - header_chars - len(opener + closer)
            body = F.substr(segment, header_chars + len(opener) + 1, length)
            turn = F.struct(role.alias("role"), self._unescape(body).alias("text"))
            return F.when(segment.startswith(opener) & segment.endswith(closer), turn)

        cases = [
            try_parse(pair, F.lit(name), F.lit(0))
            for name, pair in self.markers.items()
        ]
        first_line = F.substring_index(segment, "\n", 1)
        name = F.substr(first_line, F.lit(len(self.other_markers[0]) + 1))
        fallback = try_parse(
            self.other_markers, F.try_url_decode(name), F.length(name) + 1
        )
        return F.coalesce(*cases, fallback)

    def _escape(self, text: Column, backslashes: str) -> Column:
        return F.regexp_replace(
            text,
            f"(?s)(?={_control_string_pattern(self._controls, backslashes)})(.)",
            r"$1\\",
        )

    def _unescape(self, body: Column) -> Column:
        escaped_pattern = _control_string_pattern(self._controls, r"\\+")
        unescaped = F.regexp_replace(body, rf"(?s)(?={escaped_pattern})(.)\\", "$1")
        return F.when(body.contains("\\"), unescaped).otherwise(body)

    def _loss_spans(self, rendered: Column) -> Column:
        opener, closer = self.markers[self.loss_role]

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            span = F.struct(
                (acc["chars"] + len(opener)).alias("start"),
                (F.length(turn) - len(opener + closer)).alias("length"),
            )
            with_span = F.when(
                turn.startswith(opener), F.array_append(acc["spans"], span)
            )
            return F.struct(
                (acc["chars"] + F.length(turn)).alias("chars"),
                with_span.otherwise(acc["spans"]).alias("spans"),
            )

        empty_spans = F.array().cast("array<struct<start: int, length: int>>")
        initial_acc = F.struct(
            F.lit(len(self.begin)).alias("chars"), empty_spans.alias("spans")
        )
        return F.aggregate(rendered, initial_acc, accumulate_spans)["spans"]


def _with_piece_numbers(df: DataFrame, rows_per_piece: int) -> DataFrame:
    """Assign each ``source`` a ``piece`` number within its part, sorting only oversized parts."""
    keys = ["conv_id", "part"]
    part_sizes = df.groupBy(keys).count()
    oversized = materialize(
        part_sizes.filter(F.col("count") > rows_per_piece), "crowded-parts"
    )
    first_piece = F.lit(0).cast("bigint")
    if oversized.isEmpty():
        drop_materialized(oversized)
        return df.withColumn("piece", first_piece)

    oversized = broadcast_if_small(oversized, MAX_BROADCAST_KEYS)
    # A materialized row id breaks ties, so the sort can split identical rows across partitions
    # and stays deterministic on retries.
    to_split = semi_join(df, oversized, keys).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    to_split = materialize(to_split, "tied-turns")
    ranked = running_totals(to_split, keys, ["source", "row_no"], {"place": F.lit(1)})
    drop_materialized(to_split)
    pieces = ranked.selectExpr(
        *keys, "source", f"(running_place - 1) DIV {rows_per_piece} AS piece"
    )
    return (
        anti_join(df, oversized, keys)
        .withColumn("piece", first_piece)
        .unionByName(pieces)
    )


def _control_string_pattern(controls: list[str], infix: str = "") -> str:
    """Build a regex for any control string, with the regex ``infix`` after its first character."""
    return "|".join(
        rf"\Q{control[0]}\E{infix}\Q{control[1:]}\E" for control in controls
    )
