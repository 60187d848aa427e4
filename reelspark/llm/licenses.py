"""Scan documents for license texts and notices.

Every task holds an inverted index of the templates' winnowed fingerprints. A document's fingerprints
select candidate templates and positions, and each candidate is scored by a banded word alignment.
The corpus is read once and never shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from reelspark.llm.columns import once, whole_text
from reelspark.llm.kernels.winnowing import Template, TemplateIndex
from reelspark.llm.license_templates import TEMPLATES

# Limit on total template length, since the index is sent to the executors. The SPDX list uses about a third of it.
MAX_TEMPLATE_CHARS = 16 << 20

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "n_matched": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text: str = "text",
    min_coverage: float = 0.6,
    min_shared: float = 0.1,
    band: int = 16,
) -> DataFrame:
    """Add a ``licenses`` column listing every template match in the full text, ordered by position.

    Each match has the ``license``, the number of template words matched in order (``n_matched``), the
    fraction of the template they cover (``coverage``), and the character offsets ``start`` (zero-based)
    and ``end`` (exclusive). Case, punctuation, line breaks and comment markers are ignored. A candidate
    is aligned if it contains at least the fraction ``min_shared`` of a template's fingerprints, and the
    alignment may drift by up to ``band`` words.

    Matches never overlap: conflicts are resolved by best alignment, then shortest template, then the
    earlier one. As a result, only one license is reported for an SPDX tag that combines several.

    Null and empty texts produce an empty list. Rows are scanned independently, without deduplication.
    Other columns are preserved, but an existing ``licenses`` column is overwritten.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    if not 0 < min_coverage <= 1 or not 0 <= min_shared <= 1 or band < 0:
        raise ValueError(
            "min_coverage must be in (0, 1], min_shared in [0, 1], and band at least 0"
        )
    index = TemplateIndex(templates, min_coverage, min_shared, band)

    @arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def match_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.matches(doc_text.as_py()) for doc_text in texts],
            pa.list_(_MATCH_TYPE),
        )

    return docs.withColumn("licenses", once(match_licenses)(whole_text(text)))
