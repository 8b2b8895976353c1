"""Reconstruct chats from email and forum threads by matching quotes to their source. DataFrame operations only.

Each message is split into passages by quote level. Passages and their sentences are normalised and hashed, so a quote
still matches after being rewrapped or truncated. Quoted fingerprints are then joined to their source message.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.llm.corpus import text_or_empty
from carrel.operators.frames import computed_once
from carrel.operators.joins import lookup
from carrel.operators.numbering import add_row_numbers
from carrel.sources.scratch import (
    keeps_only_its_result,
    materialize,
    short_lived_shuffles,
)

# Shorter sentences are too common to identify a quote's source, so they are skipped unless they are a whole passage.
MIN_SENTENCE_CHARS = 16
UNKNOWN_ROLE = "unknown"
# Messages per bucket (the ``stretch`` column). Bucketing avoids task skew from huge threads and common phrases.
STRETCH_MESSAGES = 4096

_FINGERPRINT_KEYS = ("digest", "thread")
_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
_ATTRIBUTION_PATTERN = (
    r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
# Matches any run of whitespace and punctuation except a single space, the common case, which needs no replacement.
_SEPARATOR_PATTERN = r"[\s\p{Z}\p{P}](?:[\s\p{Z}\p{P}]++|(?<! ))"


def _parse_lines(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines`` of (``level``, ``body``), dropping attribution lines before deeper quotes."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def is_content(line: Column, index: Column) -> Column:
        next_level = F.greatest(
            *(F.get("lines", index + offset)["level"] for offset in (1, 2)), F.lit(0)
        )
        introduces_quote = (next_level > line["level"]) & F.rtrim(
            line["body"], F.lit(" \t\v\f")
        ).endswith(":")
        return ~(introduces_quote & line["body"].rlike(_ATTRIBUTION_PATTERN))

    text = F.when(
        F.col("text").contains("\r"), F.regexp_replace("text", r"\r\n?", "\n")
    ).otherwise(F.col("text"))
    parsed = messages.withColumn(
        "lines", F.transform(F.split(text, "\n"), parse_line)
    ).drop("text")
    return computed_once(
        computed_once(parsed).withColumn("lines", F.filter("lines", is_content))
    )


def _unquoted_text() -> Column:
    """Concatenate the unquoted ``lines`` and trim surrounding whitespace."""
    unquoted = F.array_join(
        F.filter("lines", lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.btrim(unquoted, F.lit(" \t\n"))


def _split_passages(parsed: DataFrame) -> DataFrame:
    """Explode messages into one row per passage, splitting on blank lines and changes in quote level."""
    lines = F.col("lines")

    def is_passage_start(index: Column) -> Column:
        previous = F.get(lines, index - 1)
        return (
            (index == 0)
            | (previous["level"] != lines[index]["level"])
            | (F.trim(previous["body"]) == "")
        )

    def build_passage(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size(lines))
        text = F.array_join(F.slice(lines, start + 1, end - start)["body"], " ")
        return F.struct(lines[start]["level"].alias("level"), text.alias("passage"))

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_passage_start).alias(
        "starts"
    )
    with_starts = computed_once(parsed.select("message", "thread", "lines", starts))
    return with_starts.select(
        "message", "thread", F.inline(F.transform("starts", build_passage))
    )


def _compute_fingerprints(passages: DataFrame) -> DataFrame:
    """Compute ``digest`` and ``chars`` for each passage and its longer sentences. ``thread`` is hashed in place."""

    def normalize(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), _SEPARATOR_PATTERN, " "))

    sentences = F.array_remove(
        F.transform(F.split("passage", r"[.!?]\s"), normalize), ""
    ).alias("sentences")
    with_sentences = computed_once(
        passages.select("message", "thread", "level", sentences)
    )
    long_sentences = F.filter(
        "sentences", lambda sentence: F.length(sentence) >= MIN_SENTENCE_CHARS
    )
    units = with_sentences.withColumn(
        "unit",
        F.explode(F.array_append(long_sentences, F.array_join("sentences", " "))),
    )
    hashes = F.xxhash64("thread").alias("thread"), F.xxhash64("thread", "unit").alias(
        "digest"
    )
    return units.where(F.col("unit") != "").select(
        "message", "level", *hashes, F.length("unit").alias("chars")
    )


def _message_bucket() -> Column:
    return F.floor(F.col("message") / STRETCH_MESSAGES)


def _authoring_message() -> Column:
    return F.when(F.col("level") == 0, F.col("message"))


def _resolve_quotes_within_buckets(fingerprints: DataFrame) -> DataFrame:
    """Set each quote's ``source`` to the latest earlier message in its bucket that authored it, and sum ``chars``.

    Unquoted text and unmatched quotes keep their ``digest`` for the cross-bucket lookup.
    """
    bucketed = fingerprints.withColumn("stretch", _message_bucket()).repartition(
        "stretch"
    )
    window = Window.partitionBy(*_FINGERPRINT_KEYS, "stretch").orderBy(
        "message", F.desc("level")
    )
    latest_source = F.max(_authoring_message()).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = bucketed.withColumn("source", F.when(F.col("level") > 0, latest_source))
    digest = F.when(F.col("source").isNull(), F.col("digest")).alias("digest")
    return matched.groupBy(
        "stretch", "thread", "message", "level", "source", digest
    ).agg(F.sum("chars").alias("chars"))


def _resolve_quotes_across_buckets(unresolved: DataFrame) -> DataFrame:
    """Look up the ``source`` of unresolved quotes in earlier buckets, using one row per fingerprint and bucket."""
    quotes = unresolved.where("level > 0")
    candidates = lookup(
        unresolved,
        materialize(quotes.select("digest").distinct()),
        "digest",
        "left_semi",
    )
    sources = candidates.groupBy(*_FINGERPRINT_KEYS, "stretch").agg(
        F.max(_authoring_message()).alias("source")
    )
    preceding = (
        Window.partitionBy(*_FINGERPRINT_KEYS)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return quotes.join(
        sources.withColumn("source", F.max("source").over(preceding)),
        [*_FINGERPRINT_KEYS, "stretch"],
    )


def _find_reply_targets(fingerprints: DataFrame) -> DataFrame:
    """Map each ``message`` to ``reply_to``, its most-quoted source at the shallowest matched quote level.

    Text authored by several messages is attributed to the latest one before the quote.
    """
    within_bucket = materialize(_resolve_quotes_within_buckets(fingerprints))
    cross_bucket = _resolve_quotes_across_buckets(
        within_bucket.where("source is null").drop("source")
    )
    quotes = within_bucket.unionByName(cross_bucket).where("source is not null")
    quoted_chars = quotes.groupBy("message", "level", "source").agg(
        F.sum("chars").alias("chars")
    )
    best_source = F.max_by("source", F.struct(-F.col("level"), "chars", "source"))
    return quoted_chars.groupBy("message").agg(best_source.alias("reply_to"))


def _compress_reply_runs(first_replies: DataFrame) -> DataFrame:
    """Compress runs of consecutive replies: ``conversation`` is the run's parent, ``position`` the distance to it."""
    window = Window.partitionBy("stretch").orderBy("message")
    is_run_start = ~F.col("reply_to").eqNullSafe(F.lag("message").over(window))
    numbered = first_replies.withColumn("stretch", _message_bucket()).withColumns(
        {"place": F.row_number().over(window).cast("long"), "opens_run": is_run_start}
    )
    run_start = F.max(F.when(F.col("opens_run"), F.struct("place", "reply_to")))
    runs = numbered.withColumn(
        "opening", run_start.over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    distance = F.col("place") - F.col("opening.place") + 1
    return runs.select(
        F.col("opening.reply_to").alias("conversation"),
        "message",
        distance.alias("position"),
    )


def _compute_chain_positions(replies: DataFrame) -> DataFrame:
    """Compute ``conversation`` and ``position`` for each first reply by pointer jumping to the root of its chain.

    Only the first reply extends a chain, so at most one run shares a join key, however many replies a message has.
    """
    first_replies = replies.groupBy("reply_to").agg(F.min("message").alias("message"))
    chains = materialize(
        _compress_reply_runs(first_replies).withColumn("done", F.lit(False))
    )
    while not (pending := chains.where("not done")).isEmpty():
        ancestors = chains.select(
            F.col("message").alias("conversation"),
            F.struct(*chains.columns).alias("ahead"),
        )
        updated = pending.join(ancestors, "conversation", "left").select(
            F.coalesce("ahead.conversation", "conversation").alias("conversation"),
            "message",
            (F.col("position") + F.coalesce("ahead.position", F.lit(0))).alias(
                "position"
            ),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        chains = materialize(chains.where("done").unionByName(updated))
    return chains.drop("done")


@keeps_only_its_result
def _resolve_reply_positions(parsed: DataFrame) -> DataFrame:
    """Return ``reply_to`` for each reply, plus ``conversation`` and ``position`` if it continues a conversation."""
    replies = materialize(
        _find_reply_targets(_compute_fingerprints(_split_passages(parsed)))
    )
    return replies.join(_compute_chain_positions(replies), "message", "left")


def link_replies(
    messages: DataFrame,
    thread_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``thread``, ``turn``, ``role``, ``text`` with quotes removed, and reply metadata.

    ``message`` is a row number ordered by thread and turn, and ``reply_to`` is the number of the parent message.
    The first reply to a message continues its ``conversation`` at the next ``position``. A later reply, or a message
    with no matched quote, starts a new conversation identified by its own message number.

    Rows with a null thread form one thread. Null turns sort last, and ties are broken by role and text hash. Null
    text is treated as empty, duplicate rows remain separate messages, and empty input returns no rows.
    """
    rows = messages.select(
        messages[thread_col].alias("thread"),
        messages[order_col].alias("turn"),
        messages[role_col].cast("string").alias("role"),
        text_or_empty(messages, text_col).alias("text"),
    )
    sort_keys = ["thread", F.asc_nulls_last("turn"), "role", F.xxhash64("text")]
    with short_lived_shuffles(messages.sparkSession):
        parsed = _parse_lines(add_row_numbers(rows, sort_keys, "message").rows)
        reply_positions = _resolve_reply_positions(parsed)
    unquoted = parsed.select(
        "thread", "turn", "role", _unquoted_text().alias("text"), "message"
    )
    return unquoted.join(reply_positions, "message", "left").select(
        *unquoted.columns,
        "reply_to",
        F.coalesce("conversation", "message").alias("conversation"),
        F.coalesce("position", F.lit(0)).alias("position"),
    )


def format_chats(linked: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Format ``link_replies`` output as ChatML: ``thread``, ``conversation``, ``part``, ``turns``, ``chat``.

    Long conversations are split into parts to bound row size. ``reply_to`` is the parent of a part's first message.
    Null roles default to ``UNKNOWN_ROLE``, and ChatML special tokens in the text are escaped.
    """

    def escape(text: Column) -> Column:
        return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", "< |")

    role = F.regexp_replace(F.coalesce("role", F.lit(UNKNOWN_ROLE)), r"\s+", " ")
    markup = F.concat(
        F.lit("<|im_start|>"),
        escape(role),
        F.lit("\n"),
        escape(F.col("text")),
        F.lit("<|im_end|>\n"),
    )
    entry = F.struct("position", "turn", "reply_to", markup.alias("markup"))
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = linked.groupBy("thread", "conversation", part).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return parts.select(
        "thread",
        "conversation",
        "part",
        F.col("entries")[0]["reply_to"].alias("reply_to"),
        F.col("entries.turn").alias("turns"),
        F.array_join("entries.markup", "").alias("chat"),
    )
