"""Reconstruct conversations for chat training from quoted replies.

Email and forum replies quote their parent with one ``>`` marker per nesting level. Quotes are noise
in training text, but they reveal the reply structure. Passages are normalised and hashed, so a
quote matches its original even after line rewrapping. Most replies quote a full message and match
on a single hash; trimmed or mixed quotes fall back to sentence-level matching.

Only DataFrame functions are used. A ``conv_id`` may cover an entire mailing list, so no step
gathers one into a single partition: windows run over slices of the message index, and reply chains
are resolved by pointer doubling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import MAX_BROADCAST_IDS, add_row_index, int_div
from ledgerlens.storage import checkpoint, checkpoint_to_parquet, checkpoint_and_count

SLICE_MESSAGES = 1024
MAX_TURNS = 256

QUOTE_MARKS = r"^(?:[ \t]*+>)++"

# Attribution line before a quote, ending in "wrote:" or its French, Spanish or German equivalent.
ATTRIBUTION = (
    r"(?md)^(?=.{0,200}+$).*(?:wrote|a écrit|escribió|schrieb.*) ?:[ \t]*$(?=\s*+>)"
)

SENTENCE_END = r"[.!?。]\s"
PUNCTUATION = r"[^ \p{L}\p{N}]"

# ChatML template for a single turn.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def _split_lines(text: str) -> Column:
    unix_text = F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n")
    return F.split(F.regexp_replace(unix_text, ATTRIBUTION, ""), "\n")


def _quote_depth(line: Column) -> Column:
    return F.length(F.translate(F.regexp_extract(line, QUOTE_MARKS, 0), " \t", ""))


def _is_quoted(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t")).startswith(">")


def strip_quoted_text(text: str) -> Column:
    """Remove quoted lines, attribution lines and extra blank lines from a message."""
    unquoted = F.array_join(
        F.filter(_split_lines(text), lambda line: ~_is_quoted(line)), "\n"
    )
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def _normalize_for_matching(text: Column | str) -> Column:
    return F.replace(F.regexp_replace(F.lower(text), PUNCTUATION, ""), F.lit(" "))


def _with_full_text_keys(messages: DataFrame) -> DataFrame:
    """Add a ``quotes`` flag and ``keys``, the hashes of the full text at quote levels 0 and 1."""

    def is_first_level_quote(line: Column) -> Column:
        return _is_quoted(line) & ~_is_quoted(F.substr(line, F.instr(line, ">") + 1))

    def hash_lines(lines: Column) -> Column:
        return F.xxhash64("conv_id", _normalize_for_matching(F.array_join(lines, " ")))

    unquoted = F.filter("lines", lambda line: ~_is_quoted(line))
    return messages.withColumn("lines", _split_lines("text")).select(
        *messages.columns,
        F.array(
            hash_lines(unquoted), hash_lines(F.filter("lines", is_first_level_quote))
        ).alias("keys"),
        F.exists("lines", _is_quoted).alias("quotes"),
    )


def _extract_sentences(messages: DataFrame) -> DataFrame:
    """Return one ``(copy, level, key, length)`` row per sentence.

    ``key`` is a hash of ``conv_id`` and the normalised sentence.
    """
    levels = F.col("levels")

    def unwrap_line(line: Column, index: Column) -> Column:
        """Continue the passage, or start a level-prefixed one on a level change or blank line."""
        content = F.regexp_replace(line, QUOTE_MARKS, "")
        is_continuation = levels[index].eqNullSafe(
            F.get(levels, index - 1)
        ) & content.rlike(r"\S")
        prefix = F.when(is_continuation, " ").otherwise(
            F.format_string("\n%d>", levels[index])
        )
        return F.concat(prefix, content)

    passages = F.split(F.array_join(F.transform("lines", unwrap_line), ""), "\n")
    parts = F.split("passage", ">", 2)
    normalized = _normalize_for_matching("sentence")
    return (
        messages.select("copy", "conv_id", _split_lines("text").alias("lines"))
        .withColumn("levels", F.transform("lines", _quote_depth))
        .select(
            "copy", "conv_id", F.explode(F.array_remove(passages, "")).alias("passage")
        )
        .select(
            "copy",
            "conv_id",
            parts[0].cast("int").alias("level"),
            parts[1].alias("body"),
        )
        .withColumn("sentence", F.explode(F.split("body", SENTENCE_END)))
        .where(F.col("sentence").rlike(r"[\p{L}\p{N}]"))
        .select(
            "copy",
            "level",
            F.xxhash64("conv_id", normalized).alias("key"),
            F.length(normalized).alias("length"),
        )
    )


def _find_quoted_parents(passages: DataFrame, slice_messages: int) -> DataFrame:
    """Return the ``quoted`` parent of each message that has a matching quote.

    Each quoted passage matches the latest earlier message that contains it unquoted. The parent is
    the message with the most matched text at the shallowest quote level that has a match.
    """
    source_message = F.when(F.col("level") == 0, F.col("message"))
    slice_window = Window.partitionBy("key", "slice").orderBy("message")
    passages = checkpoint(
        passages.withColumn("slice", int_div("message", slice_messages))
    )
    quotes = passages.withColumn(
        "near",
        F.max(source_message).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    ).where("level > 0")

    # This window sees one row per passage and slice, however many messages share the passage.
    lookback_window = (
        Window.partitionBy("key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slice_sources = (
        passages.groupBy("key", "slice")
        .agg(F.max(F.max(source_message)).over(lookback_window).alias("far"))
        .where("far IS NOT NULL")
    )
    return (
        quotes.join(prior_slice_sources, ["key", "slice"], "left")
        .groupBy("message", "level", F.coalesce("near", "far").alias("original"))
        .agg(F.sum("length").alias("length"))
        .where("original IS NOT NULL")
        .groupBy("message")
        .agg(
            F.max(F.struct(-F.col("level"), "length", "original"))["original"].alias(
                "quoted"
            )
        )
    )


def _trace_quotes(
    messages: DataFrame, numbered: DataFrame, slice_messages: int
) -> DataFrame:
    """Match each ``message`` to its ``quoted`` parent by full text, falling back to sentences."""
    full_texts = (
        numbered.select(
            "conv_id", "message", F.posexplode("keys").alias("level", "key")
        )
        .where(F.col("key") != F.xxhash64("conv_id", F.lit("")))
        .select("message", "level", "key", F.lit(1).alias("length"))
    )
    is_unmatched = F.col("quotes") & F.isnull("quoted")
    matches = numbered.join(
        _find_quoted_parents(full_texts, slice_messages), "message", "left"
    ).select(
        "copy",
        "message",
        "quoted",
        F.xxhash64("conv_id").alias("thread"),
        is_unmatched.alias("open"),
    )
    matches, num_unmatched = checkpoint_and_count(matches, F.col("open").cast("int"))
    parents = matches.where("quoted IS NOT NULL").select("message", "quoted")
    if not num_unmatched:
        return parents
    if num_unmatched <= MAX_BROADCAST_IDS:
        threads = F.broadcast(matches.where("open").select("thread").distinct())
        messages = messages.join(
            threads, F.xxhash64("conv_id") == F.col("thread"), "semi"
        )
    sentences = (
        _extract_sentences(messages).join(matches, "copy").where("level = 0 OR open")
    )
    return parents.union(
        _find_quoted_parents(sentences.select(*full_texts.columns), slice_messages)
    )


def _link_replies(
    messages: DataFrame, follow_order: bool, slice_messages: int
) -> DataFrame:
    """Return the ``message`` index, ``parent`` and ``by_quote`` flag for each row ID (``copy``)."""
    sort_keys = ["conv_id", F.col("turn").asc_nulls_last(), "role", "digest", "copy"]
    numbered, _ = add_row_index(messages.drop("text"), sort_keys, "message")
    previous = numbered.selectExpr(
        "message + 1 AS message", "struct(conv_id) AS previous"
    )
    follows_previous = F.lit(follow_order) & (F.col("previous") == F.struct("conv_id"))
    return (
        numbered.join(
            _trace_quotes(messages, numbered, slice_messages), "message", "left"
        )
        .join(previous, "message", "left")
        .select(
            "copy",
            "message",
            F.coalesce("quoted", F.when(follows_previous, F.col("message") - 1)).alias(
                "parent"
            ),
            F.col("quoted").isNotNull().alias("by_quote"),
        )
    )


def _resolve_chain_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``(run, above, steps, done)`` row to its chain's root run by pointer doubling.

    Each run has at most one child, so no join key has more than one row.
    """
    pointers, num_unresolved = checkpoint_and_count(
        pointers, (~F.col("done")).cast("int")
    )
    while num_unresolved:
        next_pointers = pointers.toDF("above", "next_above", "next_steps", "next_done")
        doubled = (
            pointers.where("NOT done")
            .join(next_pointers, "above")
            .selectExpr("run", "next_above", "steps + next_steps", "next_done")
        )
        pointers = pointers.where("done").union(doubled).hint("rebalance")
        pointers, num_unresolved = checkpoint_and_count(
            pointers, (~F.col("done")).cast("int")
        )
    return pointers


def _assign_conversation_positions(
    reply_links: DataFrame, slice_messages: int
) -> DataFrame:
    """Return each message's ``conversation_id``, ``position`` and, if it starts a fork, its parent.

    A run is a sequence of consecutive messages, each replying to the previous one. A window
    identifies the runs, so only the first message of each run takes part in pointer doubling.
    """
    first_replies = (
        reply_links.where("parent IS NOT NULL").groupBy("parent").agg(F.min("message"))
    )
    slice_window = Window.partitionBy(int_div("message", slice_messages)).orderBy(
        "message"
    )
    message = F.col("message")
    is_run_start = (message % slice_messages == 0) | ~F.col("continues").eqNullSafe(
        message - 1
    )
    runs = checkpoint(
        reply_links.select("message", "parent")
        .join(first_replies.toDF("continues", "message"), "message", "left")
        .withColumn("run", F.max(F.when(is_run_start, message)).over(slice_window))
    )
    root_runs = runs.where("continues IS NULL").selectExpr(
        "run", "run AS above", "bigint(parent IS NOT NULL) AS steps", "true AS done"
    )
    child_runs = (
        runs.where("message = run")
        .join(runs.selectExpr("message AS continues", "run AS above"), "continues")
        .selectExpr("run", "above", "continues - above + 1", "false")
    )
    return runs.join(
        _resolve_chain_roots(root_runs.union(child_runs)), "run"
    ).selectExpr(
        "message",
        "above AS conversation_id",
        "steps + message - run AS position",
        "if(continues IS NULL, parent, NULL) AS forks_from",
    )


def build_conversations(
    messages: DataFrame,
    follow_order: bool = True,
    max_turns: int = MAX_TURNS,
    slice_messages: int = SLICE_MESSAGES,
) -> DataFrame:
    """Group ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) into ordered reply chains.

    Quotes are matched within a ``conv_id``, and only to messages that sort earlier by ``turn``.
    With ``follow_order``, a message with no matching quote is treated as a reply to the previous
    message, as in a chat.

    The first reply to a message continues its conversation. Each later reply forks a new one that
    starts with the parent message. Conversations longer than ``max_turns`` are split into parts,
    so no messages are dropped.

    A null ``conv_id`` forms its own group, null turns sort last, null roles become ``unknown`` and
    null text is treated as empty. Ties on ``turn`` are broken by role and text hash, and duplicate
    rows are kept as separate turns. Other columns are ignored, and empty input gives empty output.

    Returns:
        ``conv_id``, ``conversation_id``, ``part`` (zero-based), ``n_turns``, ``n_quoting`` (turns
        linked by a quote), ``messages`` as (turn, role, content) structs, and ``text`` in ChatML
        format.
    """
    # Only IDs and hashes are shuffled until the last two steps.
    id_columns = F.xxhash64("text").alias(
        "digest"
    ), F.monotonically_increasing_id().alias("copy")
    messages_with_ids = messages.select("conv_id", "turn", "role", "text", *id_columns)
    keyed_messages = checkpoint_to_parquet(_with_full_text_keys(messages_with_ids))
    reply_links = checkpoint(
        _link_replies(keyed_messages, follow_order, slice_messages)
    )
    positions = _assign_conversation_positions(reply_links, slice_messages)
    fork_parent = F.struct(
        F.col("forks_from").alias("message"), F.lit(0).alias("position")
    )
    positions = positions.select(
        "conversation_id",
        F.inline(F.array(F.struct("message", "position"), fork_parent)),
    )
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("unknown")).alias("role"), "content"
    )
    sorted_turns = F.array_sort(
        F.collect_list(F.struct("position", turn.alias("turn")))
    )["turn"]
    chatml_turns = F.transform(
        "messages",
        lambda message: F.format_string(TURN_TEMPLATE, message.role, message.content),
    )
    return (
        positions.join(reply_links, "message")
        .join(keyed_messages.withColumn("content", strip_quoted_text("text")), "copy")
        .groupBy(
            "conv_id", "conversation_id", int_div("position", max_turns).alias("part")
        )
        .agg(
            F.count("*").alias("n_turns"),
            F.count_if("by_quote").alias("n_quoting"),
            sorted_turns.alias("messages"),
        )
        .withColumn("text", F.array_join(chatml_turns, ""))
    )
