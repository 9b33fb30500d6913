"""Synthetic training data for bootstrapping a secret detection model until real labelled findings are available.

All values are derived from a hash of the row ID and none is a real credential. Each is embedded in a line of code
or prose and extracted with the scanner's own pattern, so the examples have the same form as real candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.secret_scan import (
    CODE_WORDS,
    SecretModel,
    build_corpus_dictionary,
    find_secret_candidates,
    train_secret_model,
)
from orderloom.sources.folders import staged

NUM_EXAMPLES = 6000

SECRET_NAMES = "token api_key apiKey secret client_secret password passwd access_token auth_token SECRET_KEY".split()
NON_SECRET_NAMES = "sha1 sha256 md5 commit revision checksum digest etag request_id uuid hash public_key".split()
GENERIC_NAMES = "name path class title url module author date type".split()
SERVICE_PREFIXES = "ghp_ glpat- xoxb- sk_live_ sk- AIza hf_".split()
PLACEHOLDERS = """
    changeme your_api_key_here YOUR_TOKEN_HERE xxxxxxxxxxxxxxxxxxxxxxxx ************ 0123456789abcdef 1234567890
    ${SECRET_KEY} $ACCESS_TOKEN process.env.API_KEY os.environ.get {{password}} example-password [SECRET] REDACTED
    00000000000000000000000000000000 settings.database.password
""".split()
PATHS = """
    .env config/settings.py deploy/values.yaml app.properties src/main.py lib/client.js notes.txt forum crawl blog
    tests/test_client.py docs/setup.md examples/basic.js package-lock.json
""".split()
ASSIGNMENT_TEMPLATES = (
    '%s = "%s"',
    "%s = '%s'",
    "%s=%s",
    "%s: %s",
    '"%s": "%s",',
    "export %s=%s",
)
SEPARATORS = (" ", " ", "\n", ". ", ", ")


def train_baseline_model(docs: DataFrame) -> SecretModel:
    """Train a model on synthetic findings, using a dictionary built from the documents to be scanned."""
    dictionary = build_corpus_dictionary(docs)
    return train_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = CODE_WORDS,
    num_examples: int = NUM_EXAMPLES,
) -> DataFrame:
    """Generate deterministic candidates labelled with ``is_secret``, drawing context words from the dictionary."""

    def build_assignment(names: Sequence[str], value: Column) -> Column:
        name = _choose_column(
            "case",
            _choose_literal("name", names),
            _choose_literal("name", names),
            F.upper(_choose_literal("name", names)),
        )
        return F.printf(
            _choose_literal("assignment", ASSIGNMENT_TEMPLATES), name, value
        )

    values = _generate_synthetic_values(spark, dictionary, num_examples)
    random_key = values.random_key
    service_key = values.service_key
    password = values.password
    identifier = values.identifier
    uuid = values.uuid
    long_number = values.long_number
    secrets = [
        build_assignment(SECRET_NAMES, random_key),
        build_assignment(
            SECRET_NAMES,
            _choose_column("value", random_key, uuid, password, service_key),
        ),
        build_assignment(["password", "passwd", "db_password", "pwd"], password),
        _choose_column(
            "place", service_key, build_assignment(GENERIC_NAMES, service_key)
        ),
        F.concat(
            _choose_literal(
                "phrase", ["Authorization: Bearer ", "my token is ", "the api key is "]
            ),
            random_key,
        ),
        F.format_string("postgres://%s:%s@db.example.com/main", values.user, password),
    ]
    false_positives = [
        build_assignment(
            NON_SECRET_NAMES,
            _choose_column("value", random_key, random_key, uuid, long_number),
        ),
        build_assignment(
            SECRET_NAMES,
            _choose_column(
                "value", _choose_literal("placeholder", PLACEHOLDERS), identifier
            ),
        ),
        build_assignment(
            GENERIC_NAMES,
            _choose_column("value", identifier, identifier, uuid, long_number),
        ),
        F.concat(_choose_literal("name", NON_SECRET_NAMES), F.lit(" "), random_key),
        _choose_column(
            "value", identifier, identifier, uuid, long_number, values.checksum
        ),
        F.format_string(
            "postgres://user:%s@db.example.com/main",
            _choose_literal("placeholder", ["password", *PLACEHOLDERS]),
        ),
    ]
    snippet = F.when(F.col("id") % 2 == 0, _choose_column("form", *secrets)).otherwise(
        _choose_column("form", *false_positives)
    )
    # Occasionally add an unrelated keyword nearby, so such keywords do not outweigh the candidate's own name.
    distractor = F.when(
        _deterministic_int("aside", 5) == 0,
        _choose_literal("aside word", SECRET_NAMES + NON_SECRET_NAMES),
    )
    prefix = F.concat_ws(" ", distractor, values.opening)
    text = F.concat(
        prefix,
        _choose_literal("gap before", SEPARATORS),
        snippet,
        _choose_literal("gap after", " \n"),
        values.closing,
    )

    docs = values.select("id", text, _choose_literal("path", PATHS)).toDF(
        "doc_id", "text", "path"
    )
    return find_secret_candidates(staged(docs), "path").withColumn(
        "is_secret", F.col("doc_id") % 2 == 0
    )


def _generate_synthetic_values(
    spark: SparkSession, dictionary: Sequence[str], num_examples: int
) -> DataFrame:
    """Generate one synthetic value of each kind, plus context words, for each ``id``.

    Exposing the values as columns means each expression and its dictionary literal appear only once in the query
    plan, regardless of how many example templates use them.
    """

    def sample_words(salt: str, count: int, separator: str) -> Column:
        word_salts = F.lit([f"{salt} {i}" for i in range(count)])
        return F.array_join(
            F.transform(
                word_salts, lambda word_salt: _choose_literal(word_salt, dictionary)
            ),
            separator,
        )

    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(F.left(digest, F.lit(112))))
    alphanumeric = F.translate(base64, "+/", "xQ")
    length = _choose_literal(
        "length", ["20", "24", "32", "32", "40", "40", "48", "64"]
    ).cast("int")
    random_key = F.left(
        _choose_column(
            "alphabet", digest, digest, F.upper(digest), base64, alphanumeric
        ),
        length,
    )
    password = _choose_column(
        "password",
        F.left(
            F.translate(base64, "+/AaBb", "!#$%*_"),
            _deterministic_int("password length", 10) + 10,
        ),
        F.concat(
            F.initcap(sample_words("password", 2, "")),
            _deterministic_int("year", 9000) + 100,
            _choose_literal("mark", "!#$*"),
        ),
    )
    service_key = _choose_column(
        "service",
        F.concat(F.lit("AKIA"), F.upper(F.left(alphanumeric, F.lit(16)))),
        F.concat(
            _choose_literal("prefix", SERVICE_PREFIXES), F.left(alphanumeric, length)
        ),
        F.regexp_replace(alphanumeric, "^(.{17})(.{24})(.{30}).*", "eyJ$1.eyJ$2.$3"),
        F.format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", base64
        ),
    )
    identifier = _choose_column(
        "identifier",
        sample_words("plain", 2, ""),
        sample_words("snake", 3, "_"),
        F.upper(sample_words("constant", 3, "_")),
        F.replace(F.initcap(sample_words("camel", 5, " ")), F.lit(" ")),
        F.concat(
            sample_words("path", 4, "/"), F.lit("/v"), _deterministic_int("version", 20)
        ),
        F.concat(
            sample_words("slug", 4, "-"),
            F.lit("-"),
            _deterministic_int("year", 40) + 1990,
        ),
    )
    return spark.range(num_examples).withColumns(
        {
            "random_key": random_key,
            "service_key": service_key,
            "password": password,
            "identifier": identifier,
            "uuid": F.regexp_replace(
                digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
            "long_number": F.left(F.translate(digest, "abcdef", "271828"), length),
            "checksum": F.left(digest, length),
            "user": sample_words("user", 1, ""),
            "opening": sample_words("opening", 3, " "),
            "closing": sample_words("closing", 4, " "),
        }
    )


def _deterministic_int(salt: Column | str, upper_bound: int) -> Column:
    """Hash the row's ``id`` and ``salt`` to an integer in ``[0, upper_bound)``. Values are independent across salts."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _choose_literal(salt: Column | str, choices: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(choices)), "\t")[
        _deterministic_int(salt, len(choices))
    ]


def _choose_column(salt: str, *choices: Column) -> Column:
    return F.elt(_deterministic_int(salt, len(choices)) + 1, *choices)
