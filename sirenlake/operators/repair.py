"""Imputing blank names from their corresponding code columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, concat_ws, when

from sirenlake.functions.missing import is_blank
from sirenlake.operators.profiling import CODE_TO_NAME_COLUMNS, code_name_conflicts
from sirenlake.sources.scratch import stage


def impute_blank_names(
    raw: DataFrame, code_to_name: Mapping[str, str] = CODE_TO_NAME_COLUMNS
) -> DataFrame:
    """Impute blank names and return only the repaired records, with ``repaired_columns``.

    A name is imputed if more than half of the records with the same code and a non-blank name
    agree on it. The input is filtered to records with a blank name before the joins.
    """
    majority_names = stage(
        code_name_conflicts(raw, code_to_name)
        .where("2 * conflicting_rows < row_count")
        .select("checked_column", "code", "usual_name")
    )
    records = raw.where(
        array_contains(array(*map(is_blank, code_to_name.values())), True)
    )
    imputed, repaired_columns = {}, []
    for code, name in code_to_name.items():
        lookup = majority_names.frame.where(col("checked_column") == code)
        lookup = lookup.select(
            col("code").alias(code), col("usual_name").alias(f"usual_{name}")
        )
        records = records.join(lookup.hint(majority_names.join_hint()), code, "left")
        is_repaired = is_blank(name) & col(f"usual_{name}").isNotNull()
        imputed[name] = when(is_repaired, col(f"usual_{name}")).otherwise(col(name))
        repaired_columns.append(when(is_repaired, name))
    return records.select(
        *(
            imputed[name].alias(name) if name in imputed else name
            for name in raw.columns
        ),
        concat_ws(",", *repaired_columns).alias("repaired_columns"),
    ).where("repaired_columns <> ''")
