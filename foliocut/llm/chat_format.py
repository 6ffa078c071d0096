"""Render conversations as training text that is verified to parse back into the same turns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    lit,
    octet_length,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from foliocut.llm.columns import bind_once, null_to_empty

# Escape levels for a turn: nothing; backslashes and complete markers; or backslashes and every
# character that could start a marker.
VERBATIM, MARKERS, MARKER_STARTS = ESCAPE_LEVELS = (0, 1, 2)
_BACKSLASH_ESCAPE = "\\0"


@dataclass(frozen=True)
class ChatTemplate:
    r"""The format of a turn: `opening`, role, `separator`, text, `closing`, then a newline.

    Within a role or text, `\0` encodes a backslash, and `\1`, `\2` and `\3` encode the first
    character of each marker. An escaped marker therefore never appears literally in the text,
    which also prevents a tokenizer from reading it as a special token.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        if any(
            not marker or "\\" in marker or marker[0].isdigit()
            for marker in self._codes.values()
        ):
            raise ValueError(
                "a marker must not be empty, hold a backslash or start with a digit"
            )

    def header(self, role: Column, level: Column) -> Column:
        """Render a turn's prefix: the opening marker, escaped role and separator."""
        escaped = _escape_content(role, level, self._codes)
        return concat(lit(self.opening), escaped, lit(self.separator))

    def body(self, text: Column, level: Column) -> Column:
        """Escape a turn's text. The separator has no special meaning here and needs no escaping."""
        return _escape_content(text, level, {"\\1": self.opening, "\\3": self.closing})

    @property
    def footer(self) -> str:
        return f"{self.closing}\n"

    def render(self, role: Column, text: Column, level: Column) -> Column:
        """Render one turn, escaped at one of `ESCAPE_LEVELS`."""
        return concat(
            self.header(role, level), self.body(text, level), lit(self.footer)
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs.

        Each opening marker starts a turn, the next closing marker ends it, and the first
        separator in between ends the role. Parsing does not depend on the escape level.
        """

        def build_turn(fields: Column) -> Column:
            role, text = (self.unescape(get(fields, index)) for index in (0, 1))
            return struct(role.alias("role"), text.alias("text"))

        def split_fields(raw_turn: Column) -> Column:
            return split(
                substring_index(raw_turn, self.closing, 1),
                _quote_regex(self.separator),
                2,
            )

        raw_turns = F.filter(
            split(rendered, _quote_regex(self.opening)), lambda _, index: index > 0
        )
        return transform(transform(raw_turns, split_fields), build_turn)

    def unescape(self, content: Column) -> Column:
        """Decode the escape sequences in a role or text."""
        for code, marker in self._codes.items():
            content = _replace_literal(content, code, marker[0])
        return _replace_literal(content, _BACKSLASH_ESCAPE, "\\")

    @property
    def _codes(self) -> dict[str, str]:
        return {"\\1": self.opening, "\\2": self.separator, "\\3": self.closing}


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as one text per conversation.

    Each turn uses the lowest escape level at which it round-trips through render and parse, so
    only turns that conflict with the template are escaped. The full conversation is then
    round-tripped again; a mismatch means the template is ambiguous and fails the job.

    Returns `conv_id`, `part`, `text`, `loss_mask` and `n_escaped_turns`. The mask locates the
    texts of `trained_role` as (`start`, `end`) UTF-8 byte offsets into `text`.

    Each rendered text is a single value and must fit in task memory. For unbounded conversations,
    set `turns_per_part`: each range of that many turn numbers becomes a separately built `part`,
    and concatenating the parts in order gives the full text. Otherwise `part` is 0.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Null ids form a single
    conversation. Other columns are ignored.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    role = col("role")
    text = col("text")
    level = col("level")
    turns_with_levels = turns.select(
        "conv_id",
        "turn",
        part.alias("part"),
        *(null_to_empty(c).alias(c) for c in ("role", "text")),
    ).withColumn("level", _min_round_trip_level(template, role, text))

    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = template.render(role, text, level)
    end_offset = F.sum(octet_length(rendered)).over(cumulative_window) - len(
        template.footer.encode()
    )
    turns_with_offsets = turns_with_levels.withColumn("end", end_offset).withColumn(
        "start", col("end") - octet_length(template.body(text, level))
    )
    sorted_turns = sort_array(
        collect_list(struct("start", "end", "role", "text", "level"))
    )
    conversations = turns_with_offsets.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns"),
        count_if(level != VERBATIM).alias("n_escaped_turns"),
    )

    def verify_round_trip(full_text: Column) -> Column:
        expected = transform(
            "turns", lambda turn: turn.dropFields("start", "end", "level")
        )
        error = raise_error(lit(f"turns cannot be read back from {template}"))
        return when(template.parse(full_text) == expected, full_text).otherwise(error)

    rendered_turns = transform(
        "turns", lambda turn: template.render(turn.role, turn.text, turn.level)
    )
    trained_turns = F.filter("turns", lambda turn: turn.role == trained_role)
    loss_mask = transform(
        trained_turns, lambda turn: turn.dropFields("role", "text", "level")
    )
    return conversations.select(
        "conv_id",
        "part",
        bind_once(array_join(rendered_turns, ""), verify_round_trip).alias("text"),
        loss_mask.alias("loss_mask"),
        "n_escaped_turns",
    )


def extract_masked_texts(
    template: ChatTemplate, rendered: Column, loss_mask: Column
) -> Column:
    """Return the unescaped text of each span in `loss_mask`, in order."""

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start = (span.start + 1).cast("int")
            length = (span.end - span.start).cast("int")
            return template.unescape(substring(encoded, start, length).cast("string"))

        return transform(loss_mask, decode_span)

    return bind_once(rendered.cast("binary"), extract_spans)


def _min_round_trip_level(template: ChatTemplate, role: Column, text: Column) -> Column:
    expected = array(struct(role.alias("role"), text.alias("text")))
    round_trip_levels = [
        when(template.parse(template.render(role, text, lit(level))) == expected, level)
        for level in ESCAPE_LEVELS[:-1]
    ]
    return coalesce(*round_trip_levels, lit(ESCAPE_LEVELS[-1]))


def _escape_content(content: Column, level: Column, codes: dict[str, str]) -> Column:
    markers_escaped = starts_escaped = _replace_literal(
        content, "\\", _BACKSLASH_ESCAPE
    )
    for code, marker in codes.items():
        markers_escaped = _replace_literal(markers_escaped, marker, code + marker[1:])
        starts_escaped = _replace_literal(starts_escaped, marker[0], code)
    return (
        when(level == VERBATIM, content)
        .when(level == MARKERS, markers_escaped)
        .otherwise(starts_escaped)
    )


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
