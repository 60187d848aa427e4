"""Credential detection and masking using only built-in DataFrame functions.

High-recall regexes extract candidates, and a random forest trained on labelled findings filters out false
positives such as checksums, identifiers, placeholders and ordinary words. Each row is processed
independently, so the corpus is read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from reelspark.llm.columns import unpack_struct, whole_text
from reelspark.llm.forest import Forest, ForestSettings, train_forest

MASK = "[SECRET]"
# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 40
# Maximum number of other candidates in that window, given that each takes up at least six characters.
_MAX_CONTEXT_CANDIDATES = CONTEXT_CHARS // 6 + 1

# The separator between a name and its value, and the URL prefix that precedes a password.
_ASSIGNMENT_PATTERN = r"""(?:[:=]|=>)[ \t]{0,16}["'`]?"""
_URL_USER_PATTERN = r"://[^\s:/@]{0,32}:"
# Fast pre-check: the previous two characters rule out an assignment at almost every position in prose.
_ASSIGNMENT_PRECHECK_PATTERN = r"""(?<=[:=> \t"'`])(?<![^:=> \t] )"""
# Candidate types: private key blocks, URL passwords, assigned values and long tokens that are not plain words.
_KEY_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_PATTERN = rf"-----BEGIN {_KEY_LABEL_PATTERN}(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL_PATTERN}"
_URL_PASSWORD_PATTERN = rf"""(?<=:)(?<={_URL_USER_PATTERN})[^\s"'`/@]++(?=@)"""
_ASSIGNED_VALUE_PATTERN = rf"""{_ASSIGNMENT_PRECHECK_PATTERN}(?<={_ASSIGNMENT_PATTERN})(?!>|(?:[\w+]{{1,20}}+:){{0,2}}//)[^\s"'`,;&]{{6,}}+"""
_OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Za-z][a-z_/-]*+(?![\w+]))"
    r"""[\w+/-]++(?:\.[\w+/-]{8,}+){0,2}+(?:==?(?![^\s"'`,;]))?"""
)
CANDIDATE_PATTERN = rf"{_PRIVATE_KEY_PATTERN}|(?<!\w)(?:{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_OPAQUE_TOKEN_PATTERN})"
_NOT_IN_HOSTNAME_PATTERN = r"(?<!\w[.@])"

# Words common in prose, code and placeholders. Random credentials rarely contain them.
DICTIONARY = """
    access account admin api app auth base buffer build cache change client code config connection content
    context controller count create data default demo dummy enter env environment error event example factory
    fake false field file get handler here host index info input insert item key list local login main manager
    message model name none null number object option output page pass path placeholder private project provider
    public read redacted replace request required response sample secret server service session set setting store
    string test the this time todo token true type update user util value version view word write xxx your
""".split()
# Context keywords that indicate a credential, a benign value or an example.
SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential credentials auth bearer".split()
BENIGN_KEYWORDS = "sha md5 hash checksum digest commit revision etag uuid id version order invoice fingerprint".split()
EXAMPLE_KEYWORDS = "example sample dummy fake placeholder mock".split()
# Path keywords that indicate likely false positives or likely real credentials.
BENIGN_PATH_KEYWORDS = "test tests spec fixture fixtures mock example examples sample doc docs readme lock sum".split()
SENSITIVE_PATH_KEYWORDS = (
    "env config conf settings secret secrets credentials deploy prod production".split()
)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector: length, character transitions, dictionary coverage, path and context."""
    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    context = concat_ws(" ", before, after)
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    feature_exprs = [
        length,
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate(r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"),
        match_rate(r"(.)(?=\1)"),
        1 - F.length(regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        path.rlike(_build_keyword_pattern(BENIGN_PATH_KEYWORDS)),
        path.rlike(_build_keyword_pattern(SENSITIVE_PATH_KEYWORDS)),
        before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        before.rlike(rf"{_URL_USER_PATTERN}\z"),
        before.rlike(_build_keyword_pattern(SECRET_KEYWORDS) + r"\P{Alpha}*\z"),
        before.rlike(_build_keyword_pattern(BENIGN_KEYWORDS) + r"\P{Alpha}*\z"),
        context.rlike(_build_keyword_pattern(SECRET_KEYWORDS)),
        context.rlike(
            _NOT_IN_HOSTNAME_PATTERN + _build_keyword_pattern(EXAMPLE_KEYWORDS)
        ),
    ]
    return array(*[feature.cast("double") for feature in feature_exprs])


def train_secret_filter(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Train the forest on labelled findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Null strings are treated as empty and unlabelled findings are ignored. If there are no negative
    examples, the filter keeps every candidate.
    """
    feature_vector = features(
        *map(whole_text, ("value", "before", "after", "path"))
    ).alias("features")
    return train_forest(
        findings.select(
            feature_vector, col("is_secret").cast("boolean").alias("label")
        ),
        settings,
    )


def extract_secret_candidates(
    docs: DataFrame, path_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per candidate, with ``id_col`` and the :func:`train_secret_filter` inputs except the label."""
    return _with_candidates(docs, path_col, text_col).select(
        col(f"row.{id_col}"), "path", inline("candidates")
    )


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path_col: str,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Detect and mask secrets, adding ``n_candidates``, ``secrets`` and ``masked_text``.

    Each secret has character offsets ``start`` (zero-based) and ``end`` (exclusive) and the forest's
    ``score``, which is at least ``min_score``. ``path_col`` holds each document's source path.

    Null and empty texts have no candidates and are left unchanged, and a null path is treated as empty.
    Each text is scanned independently and in full. Existing columns with the output names are overwritten.
    """
    df = _with_candidates(docs, path_col, text_col)
    feature_vectors = transform(
        "candidates",
        lambda c: features(c["value"], c["before"], c["after"], col("path")),
    )
    scored = df.withColumn("described", feature_vectors).withColumns(
        {
            "scores": expr(f"transform(described, f -> {forest.probability_sql('f')})"),
            "ends": _prefix_sums(
                transform(
                    "values",
                    lambda value, i: F.length(get("gaps", i)) + F.length(value),
                )
            ),
        }
    )

    def build_finding(value: Column, i: Column) -> Column:
        end = get("ends", i).cast("long")
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            get("scores", i).alias("score"),
        )

    def mask_segment(gap: Column, i: Column) -> Column:
        return concat_ws(
            "",
            gap,
            when(get("scores", i) >= min_score, MASK).otherwise(get("values", i)),
        )

    return unpack_struct(
        scored,
        "row",
        n_candidates=size("values").cast("long"),
        secrets=F.filter(
            transform("values", build_finding),
            lambda finding: finding["score"] >= min_score,
        ),
        masked_text=when(
            col(f"row.{text_col}").isNotNull(),
            concat_ws("", transform("gaps", mask_segment)),
        ),
    )


def _with_candidates(docs: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Split each text into candidate ``values`` and surrounding ``gaps``, and add ``candidates`` with their context."""
    df = docs.select(
        struct("*").alias("row"),
        whole_text(path_col).alias("path"),
        whole_text(text_col).alias("text"),
    )
    df = df.withColumn("values", regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0))
    df = df.withColumn(
        "gaps",
        when(size("values") > 0, split("text", CANDIDATE_PATTERN)).otherwise(
            array("text")
        ),
    )

    def concat_segments(first_gap: Column) -> Column:
        segments = [get("gaps", first_gap)]
        for step in range(_MAX_CONTEXT_CANDIDATES):
            segments += [
                get("values", first_gap + step),
                get("gaps", first_gap + step + 1),
            ]
        return concat_ws("", *segments)

    # Include adjacent candidates in the context: a long name that indicates a secret is itself a candidate.
    def add_context(value: Column, i: Column) -> Column:
        before = right(concat_segments(i - _MAX_CONTEXT_CANDIDATES), lit(CONTEXT_CHARS))
        after = left(concat_segments(i + 1), lit(CONTEXT_CHARS))
        return struct(
            before.alias("before"), value.alias("value"), after.alias("after")
        )

    return df.withColumn("candidates", transform("values", add_context))


def _prefix_sums(lengths: Column) -> Column:
    """Compute prefix sums by doubling the stride, which takes O(n log n) steps for n candidates."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    strides = F.filter(
        lit([1 << power for power in range(31)]), lambda stride: stride < size("values")
    )
    return aggregate(strides, lengths, add_shifted)


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a case-insensitive regex matching any keyword, alone or within a snake_case or camelCase name."""
    return (
        rf"(?:(?<!\p{{Alpha}})|(?<=[a-z])(?=[A-Z]))(?i:{'|'.join(keywords)})(?![a-z])"
    )
