"""Join per-document findings back to their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.expressions import doc_id, text_hash
from tradelens.sources.scratch import unique_name


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Null-safe join `findings` on `doc_id`, plus `text_hash` if present. `findings` must have one row per join key."""
    join_keys = {
        name: key
        for name, key in (("doc_id", doc_id()), ("text_hash", text_hash()))
        if name in findings.columns
    }
    right_aliases = {name: unique_name(name) for name in join_keys}
    join_conditions = [
        key.eqNullSafe(F.col(right_aliases[name])) for name, key in join_keys.items()
    ]
    return docs.join(
        findings.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
