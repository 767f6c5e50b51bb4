"""Detect secrets in text and link the components that make up a credential.

A username, short password or hostname is weak evidence on its own, so these candidates are reported
only when a complementary component is nearby. Implemented entirely with built-in Spark
functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickframe.functions.frames import expanding_window
from tickframe.llm.corpus import row_key, stored
from tickframe.llm.expressions import let

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of credential component via leftmost non-overlapping Java regex matches.

    A match is dropped if capture group ``value_group`` is shorter than ``min_length`` characters.
    Weak detectors require a nearby component with one of the roles listed in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)({key_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_SECRET_KEYS = "password|passwd|secret|token|api_?key"
_ACCOUNT_KEYS = (
    "user(?:_?name|_?id)?|uid|login|(?:client|app|key|account)_?s?id|account_?name"
)
_HOST_KEYS = "host(?:name)?|server|endpoint"
_WORD_START = "(?<![A-Za-z])"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

STRONG_DETECTORS = (
    Detector(
        "assign", SECRET, _assignment_pattern(_SECRET_KEYS, "[A-Za-z0-9+/_.=-]+"), 2, 8
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        _WORD_START + _assignment_pattern(_ACCOUNT_KEYS, r"[\w.@-]{2,}"),
        needs=(SECRET,),
    ),
    Detector(
        "password",
        SECRET,
        _WORD_START
        + _assignment_pattern(
            f"{_SECRET_KEYS}|passphrase|pass|pwd", r"""[^\s"',;]{3,}"""
        ),
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_login", SECRET, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", needs=(ENDPOINT,)
    ),
    Detector(
        "opaque",
        SECRET,
        f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{20}})"
        + "".join(
            f"(?={_KEY_CHARACTER}*?{char_class})"
            for char_class in ("[0-9]", "[A-Z]", "[a-z]")
        )
        + f"{_KEY_CHARACTER}++={{0,2}}",
        needs=(IDENTIFIER,),
    ),
    Detector(
        "host",
        ENDPOINT,
        _WORD_START
        + _assignment_pattern(_HOST_KEYS, r"[\w.-]{3,}+(?::[0-9]{1,5})?(?!://)"),
        needs=(SECRET,),
    ),
    Detector(
        "url", ENDPOINT, r"""(?<![\w+])[\w+]++://[^\s"'<>/?#]++""", needs=(SECRET,)
    ),
)
# A scope ends at a blank line, a section header such as [default], or a line of dashes.
SCOPE_DELIMITER = r"\n[ \t\r]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)"


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    reach: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and the detected credential ``spans`` for every row of ``docs``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``role``,
    and ``linked``: the other roles found in the same scope within ``reach`` characters. Strong
    matches are always reported. Weak matches are reported if they are linked to a required role
    and are not contained in a strong match. Spans are sorted by start offset, then by detector
    order.

    Texts are scanned in full; null or empty texts have no spans. Rows that are duplicated, share
    an id or have a null id each get the spans of their own text. Other columns are ignored, and
    empty input returns no rows.
    """
    candidates = stored(_extract_candidates(docs, detectors), "credential-parts")
    findings = _link_nearby_candidates(candidates, reach).filter(
        (size("needs") == 0) | (arrays_overlap("needs", "linked") & ~col("covered"))
    )
    span = struct("kind", "start", "end", "role", "linked")
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", span.alias("span")))
    )
    spans_by_doc = findings.groupBy("doc").agg(sorted_spans.span.alias("spans"))
    return (
        docs.select(row_key().alias("doc"))
        .join(spans_by_doc, "doc", "left")
        .select("doc.doc_id", coalesce("spans", array()).alias("spans"))
    )


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate match with its offsets and scope index."""

    def append_delimiters(doc_matches: Column) -> Column:
        delimiters = _extract_matches(Detector("break", "", SCOPE_DELIMITER), -1)
        return when(size(doc_matches) > 0, concat(doc_matches, delimiters))

    candidates = concat(
        *[_extract_matches(detector, i) for i, detector in enumerate(detectors)]
    )
    matches = docs.select(
        row_key().alias("doc"), inline(let(candidates, append_delimiters))
    ).distinct()

    # In both windows, a partition only holds matches from a single document.
    detector_window = expanding_window(
        Window.partitionBy("doc", "detector").orderBy("ordinal")
    )
    doc_window = expanding_window(
        Window.partitionBy("doc").orderBy("start", "detector")
    )
    detector_metadata = array(
        *[
            struct(
                lit(detector.kind).alias("kind"),
                lit(detector.role).alias("role"),
                lit(list(detector.needs)).cast("array<string>").alias("needs"),
            )
            for detector in detectors
        ]
    )
    return (
        matches.repartition("doc")
        .withColumn("end", F.sum(col("gap") + col("length")).over(detector_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(col("detector") < 0).over(doc_window))
        .filter(col("valid") & (col("detector") >= 0))
        .withColumn("about", get(detector_metadata, "detector"))
        .select("doc", "scope", "detector", "start", "end", "about.*")
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Return each match's length and preceding gap; a running sum of these gives its offsets."""
    pattern = lit(detector.pattern)

    def build_match_struct(match: Column, ordinal: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            length(match.gap).alias("gap"),
            length(match.whole).alias("length"),
            (length(match.value) >= detector.min_length).alias("valid"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(full_matches))
        values = regexp_extract_all("text", pattern, detector.value_group)
        zipped = arrays_zip(
            full_matches.alias("whole"), gaps.alias("gap"), values.alias("value")
        )
        return when(
            size(full_matches) > 0, transform(zipped, build_match_struct)
        ).otherwise(array())

    return let(regexp_extract_all("text", pattern, 0), build_match_array)


def _link_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Range-join the candidates in each scope, using an equi-join on bins of size ``reach``.

    Matches of the same kind never overlap, so the number of candidates per bin is bounded.
    """

    def explode_bins(margin: int) -> Column:
        lower = col("start") - margin
        upper = col("end") + margin
        bin_size = max(reach, 1)
        return explode(
            sequence(floor(lower / bin_size), floor(upper / bin_size))
        ).alias("cell")

    other = struct("role", "start", "end", "needs")
    neighbours = candidates.select(
        "doc", "scope", explode_bins(0), other.alias("other")
    )
    start = col("start")
    end = col("end")
    other = col("other")
    is_near = (other.start <= end + reach) & (start <= other.end + reach)
    is_strong = size(other.needs) == 0
    is_covered = is_strong & (other.start <= start) & (end <= other.end)
    # Two weak candidates confirm each other only if each has a role the other requires.
    can_link = is_strong | array_contains(other.needs, col("role"))
    linked_role = when(can_link & (other.role != col("role")), other.role)
    # Every candidate matches itself, so the inner join drops none.
    return (
        candidates.select("*", explode_bins(reach))
        .join(neighbours, ["doc", "scope", "cell"])
        .filter(is_near)
        .groupBy(*candidates.columns)
        .agg(
            sort_array(collect_set(linked_role)).alias("linked"),
            bool_or(is_covered).alias("covered"),
        )
    )
