"""Detect and redact credentials: broad regexes extract candidates, and a random forest filters out false positives.

Uses only built-in Spark functions. The features are a candidate's length, character class transitions,
dictionary coverage, file path and surrounding keywords.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.corpus import apply_text_updates
from ordersieve.llm.forest import Forest, fit_forest
from ordersieve.sources.workspace import stage

MAX_EXAMPLES = 50_000
MIN_VOTE_SHARE = 0.5
CONTEXT_CHARACTERS = 48
REDACTION = "[SECRET]"

# Words that are common in identifiers and placeholders but rare in real keys.
DICTIONARY = """
    access account admin api application auth build cache change client config connection content controller data
    database default demo development dummy element enter environ error example factory fake false field file final
    foo handler here hidden host image index insert item key library local login mail manager message module name
    none null number object options package page password path placeholder private process production project
    public read redacted release replace report request required response sample secret server service session
    settings source string system test todo token true type undefined update user value variable version write your
""".split()
# Prefixes of well-known API keys, JWTs and private keys.
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "eyJ",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "-----BEGIN",
)
# Context keywords that indicate a credential, a benign value or a placeholder.
SECRET_NAME_PATTERN = r"(?:secret|token|passw(?:or)?d|passphrase|pwd|credentials?|bearer|auth|(?:api|access|private)[ _-]?key)"
BENIGN_NAME_PATTERN = r"(?:sha-?\d*|md5|hash|digest|checksum|commit|integrity|etag|uuid|[\W_]id|version|base64|url|file|name)"
PLACEHOLDER_PATTERN = r"\b(?:example|dummy|fake|placeholder|sample)\b"
ASSIGNMENT_PATTERN = r"(?:[_-]\w{1,12})?(?: is)?\W{0,8}$"
# Path types: tests and documentation, configuration, and generated files that contain many checksums.
PATH_TYPE_PATTERNS = (
    r"(?:^|[/_.-])(?:tests?|specs?|fixtures?|examples?|samples?|docs?)(?:$|[/_.-])",
    r"(?:\.(?:env|ini|cfg|conf|properties|pem|ya?ml|toml)$|config|settings|credentials)",
    r"(?:[.-]lock(?:\.json)?|\.sum|\.svg|\.map|\.min\.js)$",
)

KNOWN_PREFIX_PATTERN = rf"(?<![A-Za-z\d])(?={'|'.join(KEY_PREFIXES)})"
HAS_DIGIT_PATTERN = r"(?<![\w+/.-])(?=[A-Za-z_+/.-]*+\d)"
LONG_TOKEN_PATTERN = r"[\w+/.-]{15,}[\w+/]={0,2}"
URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s@/]{4,256}+(?=@)"
# Don't match a whole quoted string if it contains a nested candidate: the surrounding text could dilute its score.
NESTED_CANDIDATE_PATTERN = rf"""(?<!["'])(?:{KNOWN_PREFIX_PATTERN}|(?<=\s){HAS_DIGIT_PATTERN}){LONG_TOKEN_PATTERN}|-----BEGIN|{URL_PASSWORD_PATTERN}"""
NESTED_CANDIDATE_PATTERN += rf"|(?i:{SECRET_NAME_PATTERN})[\w-]{{0,13}}\W{{0,2}}[=:]"
# Only values assigned to a secret-like name may contain arbitrary characters, including spaces.
QUOTED_VALUE_PATTERNS = [
    rf"(?<={quote})(?<={name}[=:] ?{quote})(?:(?!{NESTED_CANDIDATE_PATTERN})(?:\\.|[^{quote}\\{excluded}])){{6,}}+(?={quote})"
    for name, excluded in [
        (rf"""(?i:{SECRET_NAME_PATTERN})(?:[_-]\w{{1,12}})?["']? {{0,8}}""", r"\r\n"),
        ("", r"\s=:"),
    ]
    for quote in "\"'"
]
# Candidate credentials: a private key, a URL password, an assigned value (matched in full if quoted),
# or a long token with a digit or a known prefix.
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\s\S]{16,16384}?-----END [A-Z ]{0,24}PRIVATE KEY-----",
        URL_PASSWORD_PATTERN,
        rf"""(?<=["'])(?!/[\w/.-]*+["'])(?:{"|".join(QUOTED_VALUE_PATTERNS)})""",
        r"""(?<=[=:"' ])(?<=[=:] ?["']?)(?!/)[^\s"'=:,;&()]{6,}(?<!\.)={0,2}""",
        f"(?:{HAS_DIGIT_PATTERN}|{KNOWN_PREFIX_PATTERN}){LONG_TOKEN_PATTERN}",
    ]
)


def build_candidate_features(
    path: Column, before: Column, value: Column, after: Column
) -> Column:
    """Build the feature array (doubles) for a non-empty ``value`` and its ``before`` and ``after`` context."""
    length = F.length(value)
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_density(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_pattern(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(f"(?i){pattern}"), F.lit(False))

    features = [
        length,
        match_density(r"[a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+"),
        match_density(r"(.)(?=\1)"),
        *map(match_density, [r"\d", "[A-Z]", r"[^A-Za-z\d]", r"[\dA-Fa-f]"]),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        *[contains_pattern(path, path_pattern) for path_pattern in PATH_TYPE_PATTERNS],
        contains_pattern(
            before, rf"{SECRET_NAME_PATTERN}{ASSIGNMENT_PATTERN}|://[^\s:/@]+:$"
        ),
        contains_pattern(before, BENIGN_NAME_PATTERN + ASSIGNMENT_PATTERN),
        contains_pattern(before, SECRET_NAME_PATTERN),
        contains_pattern(F.concat_ws(" ", before, after), PLACEHOLDER_PATTERN),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def fit_secret_filter(findings: DataFrame, max_examples: int = MAX_EXAMPLES) -> Forest:
    """Fit the forest on labelled ``findings``: ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    Samples up to ``max_examples`` distinct findings by hash. Findings without a value or a label
    are ignored, and ``ValueError`` is raised if none remain.
    """
    non_empty = findings.select("path", "before", "value", "after", "is_secret").filter(
        F.length("value") > 0
    )
    sampled = (
        non_empty.dropna(subset="is_secret")
        .distinct()
        .orderBy(F.xxhash64(*non_empty.columns))
        .limit(max_examples)
    )
    features = build_candidate_features(
        F.col("path"), _tail(F.col("before")), F.col("value"), _head(F.col("after"))
    )
    return fit_forest(
        stage(
            sampled.select(
                features.alias("features"), F.col("is_secret").alias("label")
            ),
            "findings",
        )
    )


def find_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "path",
    min_vote_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start`` (0-based), ``length``, ``votes`` and ``is_secret``.

    Scans the full text. ``votes`` is the fraction of trees that classify the candidate as a credential,
    and ``is_secret`` is true if it is at least ``min_vote_share``. The matched value is never returned.
    Null and empty texts have no candidates, a null path matches no path type, duplicate rows count once,
    ``doc_id`` may be null, and other columns are ignored.
    """
    key = F.struct("doc_id", F.xxhash64("text", path).alias("content"))
    candidates = F.arrays_zip(
        *[F.transform(name, F.length).alias(name) for name in ("gaps", "values")],
        "votes",
    )
    exploded = (
        _score_candidates(documents, key, forest, path)
        .select("carried", F.posexplode_outer(candidates).alias("ordinal", "candidate"))
        .select("carried.*", "ordinal", "candidate.*")
        .filter(F.col("votes").isNotNull())
        .distinct()
    )
    end = F.sum(F.col("gaps") + F.col("values")).over(
        Window.partitionBy("doc_id", "content").orderBy("ordinal")
    )
    findings = exploded.select(
        "doc_id",
        end - F.col("values"),
        "values",
        "votes",
        F.col("votes") >= min_vote_share,
    )
    return findings.toDF("doc_id", "start", "length", "votes", "is_secret")


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "path",
    min_vote_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Replace each secret with ``REDACTION``, preserving all rows and columns. Requires no shuffle.

    ``n_chars``, if present, is updated when the text changes. Rows with no secrets or null text are unchanged.
    """
    secret_flags = F.transform("votes", lambda vote_share: vote_share >= min_vote_share)
    masked_values = F.zip_with(
        "values",
        secret_flags,
        lambda value, is_secret: F.when(is_secret, REDACTION).otherwise(value),
    )
    rebuilt_text = F.array_join(
        F.zip_with(
            "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    redacted_text = F.when(F.array_contains(secret_flags, True), rebuilt_text)
    return apply_text_updates(
        _score_candidates(documents, F.struct("*"), forest, path).select(
            "carried", redacted_text
        )
    )


def _score_candidates(
    documents: DataFrame, passthrough: Column, forest: Forest, path: str
) -> DataFrame:
    """Return each row's candidate ``values``, their ``votes`` and the surrounding text as ``gaps`` (null if no candidates)."""
    values, gaps = F.col("values"), F.col("gaps")

    def build_features(value: Column, index: Column) -> Column:
        before = F.concat_ws("", _tail(F.get(values, index - 1)), _tail(gaps[index]))
        return build_candidate_features(
            F.col("path"), _tail(before), value, _head(gaps[index + 1])
        )

    return (
        documents.select(
            passthrough.alias("carried"), "text", F.col(path).alias("path")
        )
        .withColumn("values", F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0))
        .withColumn(
            "gaps", F.when(F.size(values) > 0, F.split("text", CANDIDATE_PATTERN))
        )
        .withColumn("features", F.transform(values, build_features))
        .withColumn(
            "votes", F.expr(f"transform(features, f -> {forest.vote_share('f')})")
        )
    )


def _head(text: Column) -> Column:
    return F.left(text, F.lit(CONTEXT_CHARACTERS))


def _tail(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
