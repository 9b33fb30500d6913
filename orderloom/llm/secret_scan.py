"""Detect and redact credentials using only column expressions.

A high-recall regex extracts candidates: assigned values, long mixed tokens and private keys. Most are hashes, ids
or placeholders. A random forest trained on labelled findings separates these false positives from secrets, using
each candidate's length, character transitions, dictionary coverage, file path and surrounding words as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import find_regex_matches, replace_spans, total
from orderloom.llm.forest import Forest, fit_forest
from orderloom.sources.folders import new_scratch_path, staged

MIN_PROBABILITY = 0.5
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

NUM_TREES = 40
MAX_DEPTH = 10
SEED = 42
MAX_TRAINING_FINDINGS = 200_000
DICTIONARY_SIZE = 2000

# The prefix of an assigned value. It is matched along with the value, then moved to the preceding context.
ASSIGNMENT_PREFIX = r"""[=:][ \t]*+["'`]?+"""
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERNS = (
    # A PEM private key with its header and footer, possibly truncated.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=:,\\\s]++|-(?!-))*+(?:-----END [A-Z ]++-----)?",
    # The password in a URL.
    r""":[^\s:/@"']{6,}+(?=@[\w-]++[.:/])""",
    # An assigned value, quoted or unquoted.
    rf"""{ASSIGNMENT_PREFIX}(?!//|-----BEGIN)(?:(?<=["'`])[^\s"'`]{{8,}}+|[^\s"'`,;&<>()]{{8,}}+)""",
    # A long token that is not a plain word, with optional dot-separated parts and padding.
    rf"(?<!{TOKEN_CHARACTER})(?={TOKEN_CHARACTER}{{20}})(?={TOKEN_CHARACTER}*?(?:[0-9]|[a-z][A-Z]))"
    rf"{TOKEN_CHARACTER}++(?:\.{TOKEN_CHARACTER}{{10,}}+)*+={{0,2}}+(?![^\s\"'`,;&<>()\]}}.!?#*$%|])",
)

# Keywords in a candidate's context or file path that make a secret more or less likely.
SECRET_WORDS = "secret|token|passw|passphrase|pwd|key|credential|auth|bearer"
NON_SECRET_WORDS = "sha[0-9-]|md5|hash|digest|checksum|commit|revision|etag|uuid|_id|version|public|example"
SETTINGS_PATHS = r"\.env|config|setting|secret|credential|deploy|prod|\.ya?ml|\.ini|\.properties|\.pem"
SAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|readme|\.md|lock|\.sum"

# Prefixes of well-known API keys, JSON web tokens and private keys.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN"

# Common words in code and placeholders, included in the dictionary regardless of the corpus language.
CODE_WORDS = """
    access account api application auth bearer change changeme client config credentials data database default dummy
    env environ example factory fake false file get handler here insert key local manager name none null password path
    placeholder private process provider redacted replace request response sample secret service session set settings
    string test todo token true user value with your
""".split()


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return ``CODE_WORDS`` plus the ``size`` most frequent words of 3+ ASCII letters, breaking ties alphabetically."""
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,24}+"), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    top_words = word_counts.orderBy(F.desc("count"), "word").limit(size).collect()
    return sorted({*CODE_WORDS, *(row.word for row in top_words)})


def find_secret_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret in ``text``, for manual labelling.

    The columns are ``doc_id``, ``path``, ``start``, ``end``, ``value``, and the ``before`` and ``after`` context.
    """
    return docs.select(
        "doc_id",
        F.col(path_col).alias("path"),
        F.inline(_extract_candidates(F.col("text"))),
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = CODE_WORDS,
    max_findings: int = MAX_TRAINING_FINDINGS,
    model_path: str | None = None,
) -> SecretModel:
    """Fit the forest on candidates with a boolean ``is_secret``, and save it to ``model_path`` or a scratch path.

    Findings without a label or value are dropped, and the rest are deduplicated. If more than ``max_findings``
    remain, that many are sampled by hash. Raises ``ValueError`` unless both secrets and false positives are present.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = (
        findings.select(*columns)
        .filter("is_secret IS NOT NULL AND value != ''")
        .distinct()
    )
    sampled = (
        labelled.orderBy(F.xxhash64(*columns))
        .limit(max_findings)
        .fillna("", ["before", "after"])
    )
    features = _extract_features(
        F.struct("value", "before", "after"), F.col("path"), dictionary
    )
    examples = staged(
        sampled.select(features.alias("features"), F.col("is_secret").alias("label"))
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false positives")
    forest = fit_forest(
        examples,
        model_path or new_scratch_path(findings.sparkSession, "forest"),
        NUM_TREES,
        MAX_DEPTH,
        SEED,
    )
    return SecretModel(forest, dictionary)


def score_candidates(text: Column, path: Column, model: SecretModel) -> Column:
    """Return each candidate's ``start``, ``end`` and ``probability``. A null text or path is treated as empty."""

    def score_candidate(candidate: Column) -> Column:
        probability = model.forest.probability(
            _extract_features(candidate, path, model.dictionary)
        )
        return F.struct(
            *(candidate[field].alias(field) for field in ("start", "end")),
            probability.alias("probability"),
        )

    return F.transform(_extract_candidates(text), score_candidate)


def filter_by_probability(
    candidates: Column, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Keep the scored candidates whose probability is at least ``min_probability``."""
    return F.filter(
        candidates, lambda candidate: candidate["probability"] >= min_probability
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_candidates`` and the spans of its ``secrets``, without their values.

    Duplicate rows are preserved, and other columns are ignored. No shuffle is required.
    """
    scored = docs.select(
        "doc_id",
        score_candidates(F.col("text"), F.col(path_col), model).alias("candidates"),
    )
    secrets = filter_by_probability(F.col("candidates"), min_probability)
    return scored.select(
        "doc_id",
        F.size("candidates").cast("bigint").alias("n_candidates"),
        secrets.alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``, preserving all rows and columns. Null text stays null."""
    secrets = filter_by_probability(
        score_candidates(F.col("text"), F.col(path_col), model), min_probability
    )
    return docs.withColumn(
        "text", replace_spans(F.col("text"), secrets, lambda _secret: F.lit(REDACTED))
    )


def _extract_candidates(text: Column) -> Column:
    def strip_assignment_prefix(match: Column) -> Column:
        prefix = F.regexp_extract(match["value"], f"^{ASSIGNMENT_PREFIX}", 0)
        return F.struct(
            (match["start"] + F.length(prefix)).alias("start"),
            match["end"].alias("end"),
            F.substr(match["value"], F.length(prefix) + 1).alias("value"),
            F.concat(match["before"], prefix).alias("before"),
            match["after"].alias("after"),
        )

    matches = find_regex_matches(
        F.coalesce(text, F.lit("")), "|".join(CANDIDATE_PATTERNS), CONTEXT_CHARS
    )
    return F.transform(matches, strip_assignment_prefix)


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build a candidate's feature vector as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    length = F.length(value)

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    bigrams = F.regexp_extract_all(value, F.lit("(?s)(?=(..))"), 1)
    sequential_bigrams = F.filter(
        bigrams,
        lambda pair: F.abs(F.ascii(pair) - F.ascii(F.right(pair, F.lit(1)))) <= 1,
    )
    transition_features = [
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z][A-Z]"),
        match_rate("[A-Za-z0-9][^A-Za-z0-9]"),
        F.size(F.array_distinct(bigrams)) / length,
        F.size(sequential_bigrams) / length,
    ]

    known_words = F.split(F.lit(" ".join(dictionary)), " ")
    subwords = F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]++|[A-Z]++"), 0)
    known_subwords = F.filter(
        subwords, lambda subword: F.array_contains(known_words, F.lower(subword))
    )
    coverage = (
        total(F.transform(known_subwords, lambda subword: F.length(subword))) / length
    )

    path_flags = [
        F.coalesce(path, F.lit("")).rlike(f"(?i){words}")
        for words in (SETTINGS_PATHS, SAMPLE_PATHS)
    ]

    key_name = F.regexp_extract(before, r"([\w.-]*+)\W*+(?:is\W++)?\z", 1)
    context = F.concat_ws(" ", before, candidate["after"])
    context_flags = [
        text.rlike(f"(?i){words}")
        for text in (key_name, context)
        for words in (SECRET_WORDS, NON_SECRET_WORDS)
    ]
    syntax_flags = [
        before.rlike(rf"{ASSIGNMENT_PREFIX}\z"),
        before.rlike(r"://[^\s/]*:\z"),
        value.rlike(f"^(?:{KEY_PREFIXES})"),
    ]

    features = [
        length,
        *transition_features,
        coverage,
        *path_flags,
        *context_flags,
        *syntax_flags,
    ]
    return F.array(*(feature.cast("double") for feature in features))
