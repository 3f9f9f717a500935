"""Payee entity resolution: group the descriptions that refer to the same payee.

Each description is normalized to a *name* by removing numbers and boilerplate. Misspelled,
truncated, reordered or extended variants are then merged into a more frequent *source* name.

Every step runs on distinct strings, and a name has about one blocking key per letter. Each name is
first compared with the most frequent name per key. If that is inconclusive, it is compared with all
candidates spelled within one letter of it. Names contained in others are found by their word prefix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.books import BANK, LEDGER, is_bank, is_ledger, when_side
from ledgerlens.functions.money import sum_absolute_amounts, sum_amounts
from ledgerlens.functions.similarity import similarity
from ledgerlens.functions.text import normalize_text, words
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.groups import Groups
from ledgerlens.operators.skew import lookup, tiled_join
from ledgerlens.storage import checkpoint

LETTERS = r"\p{L}+"
CODE_POINTS = 0x110000

# A word followed by a short number, e.g. "Studio 54". Used as the name if no other word remains.
NUMBERED_WORD = r"(?<!\p{L})\p{L}++ \d\d?(?![^ ,;])"

# Prefix lengths in words. Each name is indexed by the longest prefix that fits.
OPENING_WIDTHS = [2 * 4**exponent for exponent in range(8)]


@dataclass(frozen=True)
class PayeeSettings:
    """Thresholds for boilerplate detection and name matching, independent of dataset size.

    Attributes:
        boilerplate_share: Minimum fraction of distinct phrases that a boilerplate word must
            appear in. This also bounds the number of boilerplate words.
        one_payee_share: A word with at least this fraction of its rows under one payee is part
            of that payee's name, not boilerplate.
        dominance: Minimum fraction of rows that one completion of a truncated name must hold,
            among all its completions, for the two to be merged.
        min_score: Minimum ``similarity`` score for a misspelling.
        typo_share: Maximum ratio of a misspelling's row count to that of the correct spelling.
        one_off_rows: A name with at most this many rows (by default, one payment in both books)
            can be a misspelling regardless of ``typo_share``.
    """

    boilerplate_share: float = 0.004
    one_payee_share: float = 1 / 3
    dominance: float = 0.6
    min_score: int = 80
    typo_share: float = 0.25
    one_off_rows: int = 2


def _with_normalized_description(descriptions: DataFrame) -> DataFrame:
    """Add normalized description columns, uppercasing first to match all-caps bank text."""
    normalized_cols = {
        "phrase": F.array_join(words("folded", LETTERS), " "),
        "numbered": F.regexp_extract(F.lower("folded"), NUMBERED_WORD, 0),
        "ends_in_word": F.substring("folded", -1, 1).rlike(LETTERS),
    }
    case_folded = F.regexp_replace(F.upper("description"), r"\p{M}", "")
    return (
        descriptions.withColumn("folded", case_folded)
        .withColumns(normalized_cols)
        .drop("folded")
    )


def learn_boilerplate(phrases: DataFrame, settings: PayeeSettings) -> DataFrame:
    """Return each frequent ``word`` that is shared by many payees, such as "invoice" or "ltd".

    ``phrases`` has one row per ``phrase``, with its count in ``rows``. Payees are not resolved yet,
    so the first letter of a phrase's rarest word is used as a proxy; most misspellings preserve it.
    """
    exploded_words = F.explode(F.array_distinct(F.split("phrase", " ")))
    phrase_words = phrases.withColumn("word", exploded_words)
    frequencies = phrase_words.groupBy("word").count()
    min_phrase_count = settings.boilerplate_share * phrases.count()
    # Pack the count and first letter into one number so Spark can find the minimum without a sort.
    rarity_key = F.col("count") * CODE_POINTS + F.ascii("word")
    return (
        lookup(phrase_words, frequencies, ["word"], spread=["phrase"])
        .groupBy("phrase", "rows")
        .agg(F.min(rarity_key).alias("rarest"))
        .withColumn("word", exploded_words)
        .groupBy("word", F.col("rarest") % CODE_POINTS)
        .agg(F.count("*").alias("phrases"), F.sum("rows").alias("rows"))
        .groupBy("word")
        .agg(
            F.sum("phrases").alias("phrases"),
            F.expr("max(rows) / sum(rows) AS with_one_payee"),
        )
        .where(
            (F.col("phrases") >= min_phrase_count)
            & (F.col("with_one_payee") < settings.one_payee_share)
        )
        .select("word")
    )


def _with_payee_names(
    normalized_counts: DataFrame, settings: PayeeSettings
) -> DataFrame:
    """Add ``name``, the phrase without boilerplate, and the truncation flag ``may_be_cut``."""
    phrases = checkpoint(
        normalized_counts.groupBy("phrase").agg(F.sum("rows").alias("rows"))
    )
    alternatives = F.array_join(F.collect_list("word"), "|")
    pattern = F.format_string(r"(?:^| )(?:%s)(?= |$)", alternatives)
    boilerplate_regex = learn_boilerplate(phrases, settings).agg(pattern).scalar()
    name = F.expr("""CASE WHEN rest = '' THEN phrase
                WHEN startswith(numbered, rest || ' ') THEN numbered ELSE rest END""")
    return (
        normalized_counts.withColumn(
            "rest", F.trim(F.regexp_replace("phrase", boilerplate_regex, F.lit("")))
        )
        .withColumn("name", name)
        .withColumn("may_be_cut", F.expr("ends_in_word AND endswith(phrase, name)"))
    )


def _spelling_keys() -> Column:
    """Build blocking keys that ignore word order and allow one deleted letter per name."""

    def hash_word(word: Column) -> Column:
        return F.shiftright(F.xxhash64(word), 24)

    def build_word_deletion_keys(name_hash: Column, word: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        variant_hashes = F.transform(
            positions, lambda pos: hash_word(F.overlay(word, F.lit(""), pos, 1))
        )
        return F.transform(
            variant_hashes,
            lambda variant_hash: name_hash - hash_word(word) + variant_hash,
        )

    def build_name_deletion_keys(name_hash: Column) -> Column:
        alpha_words = F.filter(
            F.array_distinct("words"), lambda word: word.rlike(LETTERS)
        )
        return F.flatten(
            F.transform(
                alpha_words, lambda word: build_word_deletion_keys(name_hash, word)
            )
        )

    keys = F.aggregate(
        "words",
        F.lit(0).cast("long"),
        lambda acc, x: acc + hash_word(x),
        build_name_deletion_keys,
    )
    return F.array_distinct(F.array_append(keys, F.xxhash64(F.array_join("words", ""))))


def _most_frequent_name() -> Column:
    return F.max(F.struct("rows", "brevity", "name_id"))


def _find_shared_keys(names: DataFrame, key: Column) -> DataFrame:
    """Return each name's shared keys, with the most frequent ``source`` and ``all_rows`` per key."""
    name_keys = names.withColumn("words", F.split("name", " ")).select(
        "name_id", "rows", "brevity", key.alias("key")
    )
    aggregates = {"source": _most_frequent_name(), "all_rows": F.sum("rows")}
    return (
        Groups.of(name_keys, ["key"])
        .with_totals(**aggregates)
        .where("all_rows > rows")
        .rows()
    )


def _find_prefix_matches(names: DataFrame) -> DataFrame:
    """Find names that are a prefix of other names.

    ``source`` is the most frequent completion and ``all_rows`` the row count of all completions.
    """
    # Slicing bytes avoids counting characters, and a prefix ending mid-character matches no name.
    prefixes = (
        names.withColumn("bytes", F.col("name").cast("binary"))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("bytes") - 1)))
        .where("cut > 0")
        .selectExpr(
            "name_id", "rows", "brevity", "xxhash64(substring(bytes, 1, cut)) AS cut_id"
        )
    )
    truncated_names = names.selectExpr("name_id AS cut_id", "rows AS cut_rows")
    return (
        lookup(prefixes, truncated_names, ["cut_id"], spread=["name_id"])
        .groupBy("cut_id", "cut_rows")
        .agg(_most_frequent_name(), F.sum("rows"))
        .toDF("name_id", "rows", "source", "all_rows")
    )


def _get_most_frequent_sources(key_matches: DataFrame, kind: str) -> DataFrame:
    """Return the top candidate per key, the only one that can hold a majority of the key's rows."""
    return key_matches.where(
        "source.rows >= rows AND source.name_id != name_id"
    ).select(
        "name_id",
        F.col("source.name_id").alias("source_id"),
        F.lit(kind).alias("kind"),
        F.expr("source.rows / all_rows AS share"),
    )


def _find_contained_sources(names: DataFrame) -> DataFrame:
    """Find multi-word names that are a word n-gram of another name and at least as frequent.

    Long names have too many n-grams to enumerate. Only those with a length in ``OPENING_WIDTHS``
    are looked up first, which gives the start positions and lengths worth checking.
    """

    def hash_ngram(start: Column | str | int, length: Column | str) -> Column:
        return F.xxhash64(F.array_join(F.slice("words", start, length), " "))

    tokenized = names.withColumn("words", F.split("name", " ")).withColumn(
        "size", F.size("words")
    )
    widths = F.filter(F.lit(OPENING_WIDTHS), lambda width: width <= F.col("size"))
    prefix_index = (
        tokenized.where("size > 1")
        .groupBy(
            hash_ngram(1, F.array_max(widths)).alias("opening"),
            F.col("size").alias("length"),
        )
        .agg(F.max("rows").alias("most_rows"))
    )
    probe_ngrams = (
        tokenized.withColumn("width", F.explode(F.lit(OPENING_WIDTHS)))
        .where("width < size")
        .withColumn("start", F.explode(F.expr("sequence(1, size - width + 1)")))
        .select(
            "name_id",
            "rows",
            "size",
            "start",
            hash_ngram("start", "width").alias("opening"),
        )
    )
    candidate_ngrams = checkpoint(
        lookup(probe_ngrams, prefix_index, ["opening"], spread=["name_id", "start"])
        .where("most_rows >= rows AND length < size AND start + length - 1 <= size")
        .join(tokenized.select("name_id", "words"), "name_id")
        .select("name_id", "rows", hash_ngram("start", "length").alias("source_id"))
        .distinct()
    )
    sources = names.selectExpr("name_id AS source_id", "rows AS source_rows")
    return (
        lookup(candidate_ngrams, sources, ["source_id"], spread=["name_id"])
        .where("source_rows >= rows")
        .selectExpr("name_id", "source_id", "'run' AS kind", "double(NULL) AS share")
    )


def _find_extra_spelling_candidates(
    spelling_keys: DataFrame, links: DataFrame, settings: PayeeSettings
) -> DataFrame:
    """Find all candidates sharing a spelling key that could add to or outrank a name's ``links``."""
    best_source_counts = (
        links.where(F.col("source_rows") > settings.one_off_rows)
        .groupBy("name_id")
        .agg(F.max("source_rows").alias("best_rows"))
    )
    probes = (
        spelling_keys.join(best_source_counts, "name_id", "left")
        .withColumn("least_rows", F.expr("coalesce(best_rows + 1, rows)"))
        .where("source.rows >= least_rows")
        .select("key", "name_id", "least_rows")
    )
    sources = spelling_keys.selectExpr(
        "key", "name_id AS source_id", "rows AS source_rows"
    )
    return (
        tiled_join(probes, sources, ["key"], ["name_id"], ["source_id"])
        .where("source_rows >= least_rows AND source_id != name_id")
        .selectExpr(
            "name_id", "source_id", "'spelling' AS kind", "double(NULL) AS share"
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, names: DataFrame, settings: PayeeSettings
) -> DataFrame:
    """Filter ``candidates`` to the pairs where the name is a variant of the source."""
    name = F.col("name")
    source = F.col("source")
    row_count = F.col("rows")
    kind = F.col("kind")
    share = F.col("share")
    score = F.col("score")
    is_rare = (row_count <= settings.typo_share * F.col("source_rows")) | (
        row_count <= settings.one_off_rows
    )
    is_misspelled = (score == 100) | (is_rare & (score >= settings.min_score))
    # A single word that is only a prefix of another word ("Martin", "Martinez") is a separate name.
    is_truncated = F.expr(
        "startswith(source, name || ' ') OR may_be_cut AND contains(name, ' ')"
    )
    contains_source = F.expr("contains(' ' || name || ' ', ' ' || source || ' ')")
    is_variant = (
        F.when(kind == "spelling", is_misspelled)
        .when(kind == "beginning", is_truncated & (share >= settings.dominance))
        .when(kind == "first_word", contains_source & (share >= 0.5))
        .otherwise(contains_source)
    )
    similarity_inputs = (
        F.when(kind == "spelling", normalize_text(text)) for text in (name, source)
    )
    sources = names.selectExpr(
        "name_id AS source_id", "name AS source", "rows AS source_rows"
    )
    return (
        lookup(checkpoint(candidates), sources, ["source_id"], spread=["name_id"])
        .join(names, "name_id")
        .withColumn("score", similarity(*similarity_inputs))
        .where(is_variant)
        .select("name_id", "source_id", "source_rows")
    )


def _build_variant_edges(names: DataFrame, settings: PayeeSettings) -> DataFrame:
    """Build an edge from each name to the most frequent name it is a variant of.

    If even that source has at most ``one_off_rows`` rows, the correct spelling is ambiguous, so
    the name is linked to all of its sources.
    """
    spelling_keys = checkpoint(_find_shared_keys(names, F.explode(_spelling_keys())))
    first_word_keys = _find_shared_keys(names, F.xxhash64(F.col("words")[0]))
    top_candidates = (
        _get_most_frequent_sources(spelling_keys, "spelling")
        .union(_get_most_frequent_sources(_find_prefix_matches(names), "beginning"))
        .union(_get_most_frequent_sources(first_word_keys, "first_word"))
        .union(_find_contained_sources(names))
        .groupBy("name_id", "source_id", "kind")
        .agg(F.max("share").alias("share"))
    )
    links = checkpoint(_verify_candidates(top_candidates, names, settings))
    best_source = F.max(F.struct("source_rows", "source_id")).over(
        Window.partitionBy("name_id")
    )
    return (
        links.union(
            _verify_candidates(
                _find_extra_spelling_candidates(spelling_keys, links, settings),
                names,
                settings,
            )
        )
        .withColumn("best", best_source)
        .where(
            f"source_id = best.source_id OR best.source_rows <= {settings.one_off_rows}"
        )
        .selectExpr("name_id AS first", "source_id AS second")
    )


def payee_name_groups(
    books: DataFrame, settings: PayeeSettings = PayeeSettings()
) -> DataFrame:
    """Map each distinct description to its ``payee``, with row counts and totals per book.

    ``payee`` is the group's most frequent name, lowercased and without boilerplate. Descriptions
    that contain no letters are excluded.
    """
    descriptions = checkpoint(
        books.groupBy("description")
        .agg(
            F.count_if(is_ledger()).alias("ledger_rows"),
            F.count_if(is_bank()).alias("bank_rows"),
            sum_amounts(when_side(LEDGER, "amount")).alias("ledger_total"),
            sum_amounts(when_side(BANK, "amount")).alias("bank_total"),
        )
        .where(F.col("description").rlike(LETTERS))
        .transform(_with_normalized_description)
    )
    normalized_cols = ["phrase", "numbered", "ends_in_word"]
    normalized_counts = descriptions.groupBy(*normalized_cols).agg(
        F.expr("sum(ledger_rows + bank_rows) AS rows")
    )
    phrase_names = checkpoint(
        _with_payee_names(checkpoint(normalized_counts), settings)
    )
    names = checkpoint(
        phrase_names.groupBy("name").agg(
            F.sum("rows").alias("rows"),
            F.min("may_be_cut").alias("may_be_cut"),
            F.xxhash64("name").alias("name_id"),
            (-F.length("name")).alias("brevity"),
        )
    )
    components = connected_components(_build_variant_edges(names, settings)).toDF(
        "name_id", "component"
    )
    clustered_names = checkpoint(
        names.join(components, "name_id", "left").withColumn(
            "component", F.coalesce("component", "name_id")
        )
    )
    canonical_name = F.max_by("name", F.struct("rows", "name_id"))
    payees = (
        Groups.of(clustered_names, ["component"])
        .with_totals(payee=canonical_name)
        .rows()
    )
    payee_lookup = lookup(
        phrase_names, payees.select("name", "payee"), ["name"], spread=normalized_cols
    )
    return lookup(
        descriptions, payee_lookup, normalized_cols, spread=["description"]
    ).select(
        "description", "payee", "ledger_rows", "bank_rows", "ledger_total", "bank_total"
    )


def findings_by_payee(findings: DataFrame, payees: DataFrame) -> DataFrame:
    """Count findings and sum their absolute amounts per payee and finding type.

    ``payees`` is the output of ``payee_name_groups``. Findings with no payee are grouped under null.
    """
    return (
        findings.groupBy("description", "finding_type")
        .agg(F.count("*").alias("findings"), sum_absolute_amounts().alias("money"))
        .join(payees.select("description", "payee"), "description", "left")
        .groupBy("payee", "finding_type")
        .agg(
            F.sum("findings").alias("finding_count"),
            sum_amounts("money").alias("total_amount"),
        )
    )
