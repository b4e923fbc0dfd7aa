"""Format chat logs as training texts, dropping snapshots that are prefixes of longer logs.

Services often log the whole conversation after every turn, each time under a new id. Training on
every snapshot would overrepresent the early turns. A rolling hash identifies each prefix of each
conversation, and a conversation is kept only if it is not a proper prefix of another.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.llm.expressions import MAX_ID, text_or_empty
from railclock.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

_HASH_HALVES = ("low", "high")
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn, and the role whose messages the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of another.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has the rendered ``text``, ``n_turns``, ``trained_spans`` (code point ranges of the
    trained role's texts, including end delimiters) and ``n_copies`` (the number of identical
    conversations, of which the smallest id is kept). Only roles and texts are compared, not turn
    numbers.

    The output has one row per ``part`` of ``turns_per_part`` turn numbers, so a very long
    conversation is spread across tasks. Concatenating its parts in order gives the full text.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. Different messages
    with the same turn number are ordered by role and text hash, and null turns sort last.
    A null text is treated as empty, and a null role as ``unknown``.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(MAX_ID))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    message = F.struct(
        turn.alias("turn"), role.alias("role"), text_or_empty("text").alias("text")
    )
    part = F.call_function("div", turn, F.lit(turns_per_part)).alias("part")
    by_part = messages.filter(F.col("conv_id").isNotNull()).groupBy("conv_id", part)

    digests = by_part.agg(
        F.sort_array(F.collect_set(_hash_message(message))).alias("digests")
    )
    deduped_keys = _drop_prefix_conversations(materialize(digests, "digests"))
    turns = F.transform(
        F.collect_set(message),
        lambda msg: _hash_message(msg).withField("text", msg.text),
    )
    parts = by_part.agg(F.sort_array(turns).alias("turns"))
    return parts.join(deduped_keys, _PART_KEY).select(
        *_PART_KEY,
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda msg: _render_turn(msg, template)), ""
        ).alias("text"),
        _loss_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _hash_message(message: Column) -> Column:
    """Replace a message's text with two hashes. The resulting struct is the message's sort key."""
    hashes = (
        F.xxhash64(F.lit(half), message.role, message.text).alias(half)
        for half in _HASH_HALVES
    )
    return F.struct(message.turn.alias("turn"), message.role.alias("role"), *hashes)


def _drop_prefix_conversations(parts: DataFrame) -> DataFrame:
    """Drop conversations that are duplicates or proper prefixes of another.

    Both sides of the anti-join have one row per hash, so common prefixes do not cause skew.
    """
    prefixes = _compute_prefix_hashes(parts)
    by_full_hash = prefixes.filter("is_last").groupBy("prefix")
    deduped = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select("prefix").distinct()
    maximal = deduped.join(proper_prefixes, "prefix", "left_anti").drop("prefix")
    return parts.select(*_PART_KEY).join(maximal, "conv_id")


def _compute_prefix_hashes(parts: DataFrame) -> DataFrame:
    """Return a 128-bit hash of the conversation up to each turn, with an ``is_last`` flag.

    The hash is a cumulative XOR of one term per turn, derived from its position and content. Each
    part starts from the combined hash of the preceding parts, so no task needs a whole conversation.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)

    def over_preceding(agg_expr: Column) -> Column:
        return F.coalesce(agg_expr.over(preceding_window), F.lit(0))

    sizes = parts.select(*_PART_KEY, F.size("digests").alias("n_turns"))
    last_index = F.when(F.lead("part").over(conv_window).isNull(), F.col("n_turns") - 1)
    offsets = sizes.withColumns(
        {"start": over_preceding(F.sum("n_turns")), "last_at": last_index}
    )
    turns = parts.join(offsets, _PART_KEY).selectExpr(
        "*", "posexplode(digests) AS (at, digest)"
    )
    hash_exprs = (
        f"xxhash64(start + at, digest.{half}) AS {half}" for half in _HASH_HALVES
    )
    turn_hashes = turns.selectExpr(
        *_PART_KEY, "at", "at <=> last_at AS is_last", *hash_exprs
    )

    part_hashes = turn_hashes.groupBy(*_PART_KEY).agg(
        *(F.bit_xor(h).alias(h) for h in _HASH_HALVES)
    )
    preceding_hash = F.struct(
        *(over_preceding(F.bit_xor(h)).alias(h) for h in _HASH_HALVES)
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("at")
    prefix = (
        F.bit_xor(h).over(part_window).bitwiseXOR(F.col("before")[h]).alias(h)
        for h in _HASH_HALVES
    )
    joined = turn_hashes.join(
        part_hashes.select(*_PART_KEY, preceding_hash.alias("before")), _PART_KEY
    )
    return joined.select("conv_id", F.struct(*prefix).alias("prefix"), "is_last")


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_turn_header(turn, template), turn["text"], F.lit(template.after_text)
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_turn_header(turn, template))
        stop = acc["length"] + F.length(_render_turn(turn, template))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
