"""Labelled findings to bootstrap the secret filter until a team has its own reviewed findings.

All values are synthetic. They are derived from hashes of a row number and follow common formats of
credentials and of benign strings that resemble them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.secret_scan import DICTIONARY, KEY_PREFIXES

DEFAULT_FINDING_COUNT = 8_000

# The text before a value.
SECRET_PREFIXES = (
    *(
        'token = "',
        "password=",
        "PASSWORD: ",
        '"api_key": "',
        "SECRET_KEY='",
        "client_secret=",
        "DB_PASSWD=",
    ),
    *(
        "Authorization: Bearer ",
        "export ACCESS_TOKEN=",
        "the password is ",
        "postgres://app:",
        'apiKey: "',
    ),
)
BENIGN_PREFIXES = (
    *(
        "sha256: ",
        "commit ",
        'checksum = "',
        '"integrity": "',
        "request_id=",
        'ETag: "',
        "md5=",
        '"id": "',
    ),
    *("version = ", "image/png;base64,", "token count, digest: ", "file: "),
)
NEUTRAL_PREFIXES = (
    "",
    "see ",
    "and then, ",
    "as shown in\n",
    "result = ",
    "Note: ",
    'title="',
    "no token was sent to ",
)
ALL_PREFIXES = SECRET_PREFIXES + BENIGN_PREFIXES + NEUTRAL_PREFIXES
# The text after a value.
NEUTRAL_SUFFIXES = (
    '"\n',
    "\n",
    " and so on.",
    "; next = 1",
    '", "port": 8080}',
    "",
    " at mail.example.org",
)
PLACEHOLDER_SUFFIXES = (
    '"  # dummy value',
    " (example only)",
    '" // fake, for the sample app',
)
# The path of the document containing a finding.
TEST_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "spec/fixtures/users.yml",
)
PATHS = (
    *TEST_PATHS,
    "",
    "web",
    "forum",
    "src/app.py",
    ".env",
    "config/prod.yaml",
    "main.go",
    "yarn.lock",
    "go.sum",
)

RANDOM_FORMATS = ("hex", "upper_hex", "alphanumeric", "base64")
STRUCTURED_FORMATS = ("number", "uuid", "identifier", "host", "release", "word")
# Each case is (value formats, prefixes, suffixes, paths, is_secret).
CASES = (
    (RANDOM_FORMATS, SECRET_PREFIXES, NEUTRAL_SUFFIXES, PATHS, True),
    (
        ("hex", "password", "alphanumeric"),
        SECRET_PREFIXES,
        NEUTRAL_SUFFIXES,
        PATHS,
        True,
    ),
    (
        ("prefixed", "prefixed", "private_key"),
        ALL_PREFIXES,
        NEUTRAL_SUFFIXES,
        PATHS,
        True,
    ),
    (
        RANDOM_FORMATS + STRUCTURED_FORMATS,
        BENIGN_PREFIXES,
        NEUTRAL_SUFFIXES,
        PATHS,
        False,
    ),
    (("hex", *STRUCTURED_FORMATS), NEUTRAL_PREFIXES, NEUTRAL_SUFFIXES, PATHS, False),
    (
        ("placeholder", "mask", "identifier", "word"),
        SECRET_PREFIXES,
        NEUTRAL_SUFFIXES + PLACEHOLDER_SUFFIXES,
        PATHS,
        False,
    ),
    (RANDOM_FORMATS, ALL_PREFIXES, PLACEHOLDER_SUFFIXES, TEST_PATHS, False),
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = DEFAULT_FINDING_COUNT
) -> DataFrame:
    """Generate ``count`` deterministic labelled findings for ``fit_secret_filter``."""
    cases = F.array(
        *[
            F.struct(*map(_array_literal, choices), F.lit(is_secret))
            for *choices, is_secret in CASES
        ]
    )
    sampled_cases = spark.range(count).select(
        "id", F.inline(F.array(_random_element(cases, "case")))
    )
    sampled_cases = sampled_cases.toDF(
        "id", "shapes", "befores", "afters", "paths", "is_secret"
    )
    values_by_format = F.create_map(
        *[
            column
            for format_name, value in _build_value_generators().items()
            for column in (F.lit(format_name), value)
        ]
    )
    return sampled_cases.select(
        _random_element(F.col("paths"), "path").alias("path"),
        F.concat_ws(
            " ", _random_word("lead"), _random_element(F.col("befores"), "before")
        ).alias("before"),
        values_by_format[_random_element(F.col("shapes"), "shape")].alias("value"),
        _random_element(F.col("afters"), "after").alias("after"),
        "is_secret",
    )


def _build_value_generators() -> dict[str, Column]:
    hex_digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(hex_digest)), r"\s|=", "")
    alphanumeric = F.translate(base64, "+/", "Qz")
    size = 12 + _random_int("size", 53)
    number = _random_int("number", 10**18)
    word1 = _random_word("first")
    word2 = _random_word("second")
    word3 = _random_word("third")
    small_int = _random_int("small", 100)
    prefix, symbol = _random_choice(KEY_PREFIXES[:-1], "prefix"), _random_choice(
        ["!", "#", "$", "@", "*", "%%"], "mark"
    )
    key_body = F.when(
        prefix == F.upper(prefix), F.upper(F.substring(alphanumeric, 1, 16))
    ).otherwise(alphanumeric)
    return {
        "hex": F.left(hex_digest, size),
        "upper_hex": F.upper(F.left(hex_digest, size)),
        "alphanumeric": F.left(alphanumeric, size),
        "base64": F.concat(F.left(base64, size), F.lit("==")),
        "password": F.concat(
            F.left(alphanumeric, 5 + _random_int("short", 10)), symbol, small_int
        ),
        "prefixed": F.concat(prefix, F.left(key_body, size + 12)),
        "private_key": F.format_string(
            "-----BEGIN %2$s-----\n%1$s\n-----END %2$s-----",
            base64,
            F.lit("PRIVATE KEY"),
        ),
        "number": number.cast("string"),
        "uuid": F.regexp_replace(
            hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "identifier": F.concat(
            word1,
            F.initcap(word2),
            _random_choice(["", "_", "."], "joint"),
            word3,
            small_int,
        ),
        "host": F.format_string("%s%d.%s.com", word1, small_int, word2),
        "release": F.format_string(
            "%s-%d.%d.0-20%02d0115",
            word1,
            _random_int("major", 9),
            small_int,
            small_int,
        ),
        "word": F.concat(
            word1, _random_choice(["ing", "ation", "ness", "ment."], "ending")
        ),
        "placeholder": F.replace(
            _random_choice(["YOUR_?_HERE", "<your-?>", "${?}", "changeme-?"], "form"),
            F.lit("?"),
            word1,
        ),
        "mask": F.repeat(
            _random_choice(["x", "X", "*", "0"], "filler"), size.cast("int")
        ),
    }


def _random_int(salt: str, upper_bound: int | Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id"), upper_bound)


def _random_element(choices: Column, salt: str) -> Column:
    return choices[_random_int(salt, F.size(choices))]


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return _random_element(_array_literal(choices), salt)


def _array_literal(texts: Sequence[str]) -> Column:
    """Build a constant array by splitting a single literal, because each literal costs a JVM call."""
    return F.split(F.lit("\t".join(texts)), "\t")


def _random_word(salt: str) -> Column:
    return _random_choice(DICTIONARY, salt)
