"""Chat formatting by prefix-target expansion, using only column expressions.

Each assistant turn becomes a separate training example, with all preceding turns as context and only its own text as
the target. Output size is therefore quadratic in conversation length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.expressions import prefix_scan

ASSISTANT = "assistant"

# Maximum number of turns aggregated into one row, to bound task memory for very long conversations.
TURNS_PER_PART = 1024
LAST_RANGE = 2**63 - 1

RANGE_KEYS = ["conversation", "turn_range"]

# Control strings of common chat templates and tokenizers, also escaped to prevent special token injection.
COMMON_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Control strings in roles and texts are escaped with a backslash after the first character, as in ``<\\/s>``.
    Already escaped ones get an additional backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_STRINGS

    def __post_init__(self) -> None:
        tokens = self.control_strings
        suffixes = [
            token[offset:] for token in tokens for offset in range(1, len(token))
        ]
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if len({self.turn_start, self.text_start, self.turn_end}) < 3:
            raise ValueError("the three markers must differ")
        if any(
            suffix.startswith(token) or token.startswith(suffix)
            for suffix in suffixes
            for token in tokens
        ):
            raise ValueError("no control string may begin inside another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The template markers and reserved strings that must be escaped."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, self._openings(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted_text, rf"\Q{self.turn_end}\E"), ""),
            parse_turn,
        )

    def _openings(self) -> str:
        """Build a regex that matches the first character of any control string, escaped or not."""
        patterns = []
        for first_char in sorted({token[0] for token in self.control_strings}):
            suffixes = "|".join(
                rf"\Q{token[1:]}\E"
                for token in self.control_strings
                if token[0] == first_char
            )
            patterns.append(rf"\Q{first_char}\E(?=\\*+(?:{suffixes}))")
        return "|".join(patterns)


def build_training_examples(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per assistant turn from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, a zero-based ``example_no``, the formatted ``text``, and a loss mask from
    ``loss_start`` to ``loss_end`` that covers the reply without its markers. ``is_whole`` is true if the example
    includes the conversation's last turn. With ``keep_unanswered``, a conversation that does not end in a reply gets
    an extra example with all its turns and an empty mask.

    An example is a single row unless its turn count or turn numbers overflow ``turns_per_part``. It then has one row
    per zero-based ``part``, to be read in that order, and only the last part has a mask.

    Null roles and texts are treated as empty, and null ids as one conversation. Turns with a null number sort last,
    in a separate part. Ties are broken by role and text, and duplicate rows are kept. Other columns are ignored.
    """
    turn_range = F.call_function(
        "div", F.col("turn").cast("bigint"), F.lit(turns_per_part)
    )
    turns_df = conversations_df.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(turn_range, F.lit(LAST_RANGE)).alias("turn_range"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts_df = (
        _format_parts(turns_df, template, turns_per_part)
        .join(_summarize_turn_ranges(turns_df, turns_per_part), RANGE_KEYS)
        .withColumn("part", F.col("parts_before_range") + F.col("part_in_range"))
        .withColumn(
            "replies_before",
            F.col("replies_before_range") + F.col("replies_before_in_range"),
        )
    )

    # A part is truncated after the target reply if it contains it, and is included in full in all later examples.
    last_example_no = (
        F.col("whole_example") if keep_unanswered else F.col("all_replies") - 1
    )
    examples_df = parts_df.filter(
        F.col("replies_before") <= last_example_no
    ).withColumn("example_no", F.explode(F.sequence("replies_before", last_example_no)))
    reply_span = F.get(
        "replies", (F.col("example_no") - F.col("replies_before")).cast("int")
    )
    return examples_df.select(
        "conversation.conv_id",
        "example_no",
        "part",
        F.coalesce(
            F.left("text", reply_span["end"] + len(template.turn_end)), "text"
        ).alias("text"),
        F.coalesce(reply_span["start"], F.lit(0)).alias("loss_start"),
        F.coalesce(reply_span["end"], F.lit(0)).alias("loss_end"),
        (F.col("example_no") == F.col("whole_example")).alias("is_whole"),
    )


def parse_example_parts(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each example row into ``turns``, ``trained_text`` and ``formatted_chars``, without a shuffle.

    ``turns`` is null unless ``is_whole`` is true, and ``trained_text`` is null for rows without a mask. Ordering by
    ``example_no`` and ``part`` therefore yields each turn and each reply of a ``conv_id`` exactly once.
    """
    target_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    return examples_df.select(
        "conv_id",
        "example_no",
        "part",
        F.when(F.col("is_whole"), template.read_turns(F.col("text"))).alias("turns"),
        F.when(F.col("loss_end") > 0, template.unescape(target_text)).alias(
            "trained_text"
        ),
        F.length("text").alias("formatted_chars"),
    )


def collect_in_part_order(column: str) -> Column:
    """Collect the non-null values of a ``parse_example_parts`` column, ordered by example and part."""
    keyed_value = F.when(F.isnotnull(column), F.struct("example_no", "part", column))
    return F.sort_array(F.collect_list(keyed_value))[column]


def reconstruct_conversations(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate examples into the ``turns``, ``trained_text`` and ``formatted_chars`` of each ``conv_id``.

    Intended for validating output against its source. Each conversation is collected into a single row; for very
    long conversations, use ``parse_example_parts``.
    """
    parts_df = parse_example_parts(examples_df, template)
    return parts_df.groupBy("conv_id").agg(
        F.flatten(collect_in_part_order("turns")).alias("turns"),
        F.array_join(collect_in_part_order("trained_text"), "").alias("trained_text"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _format_parts(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Build each part's formatted ``text`` and the ``start`` and ``end`` offsets of its ``replies``.

    Each turn range maps to one part, unless duplicate turn numbers push it over ``turns_per_part``.
    """

    def format_turn(turn: Column) -> Column:
        body = template.escape(turn["text"])
        text = F.concat(template.header(turn["role"]), body, F.lit(template.turn_end))
        return F.struct(
            text.alias("whole"),
            F.when(turn["role"] == ASSISTANT, F.length(body)).alias("reply_chars"),
        )

    def get_reply_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return F.struct((end - turn["reply_chars"]).alias("start"), end.alias("end"))

    window = (
        Window.partitionBy(*RANGE_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = turns_df.withColumns(
        {
            "part_in_range": F.floor(F.count("*").over(window) / turns_per_part),
            "earlier_replies": F.count_if(F.col("role") == ASSISTANT).over(window),
        }
    )
    parts_df = numbered_df.groupBy(*RANGE_KEYS, "part_in_range").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), format_turn
        ).alias("turns"),
        F.min("earlier_replies").alias("replies_before_in_range"),
    )
    spans = F.zip_with(
        "turns",
        prefix_scan(F.transform("turns.whole", lambda text: F.length(text))),
        get_reply_span,
    )
    replies = F.filter(spans, lambda span: span["start"].isNotNull())
    return parts_df.withColumns(
        {"text": F.array_join("turns.whole", ""), "replies": replies}
    ).drop("turns")


def _summarize_turn_ranges(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each range's preceding part and reply counts, ``all_replies`` and ``whole_example``, omitting text."""
    ranges_df = turns_df.groupBy(*RANGE_KEYS).agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts"),
        F.count_if(F.col("role") == ASSISTANT).alias("replies"),
        F.max(F.struct("turn", "role")).alias("last"),
    )
    window = Window.partitionBy("conversation").orderBy("turn_range")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_replies = F.sum("replies").over(unbounded_window)
    ends_in_reply = F.last("last.role").over(unbounded_window) == ASSISTANT
    return ranges_df.select(
        *RANGE_KEYS,
        *(
            (F.sum(name).over(window) - F.col(name)).alias(f"{name}_before_range")
            for name in ("parts", "replies")
        ),
        total_replies.alias("all_replies"),
        (total_replies - ends_in_reply.cast("int")).alias("whole_example"),
    )
