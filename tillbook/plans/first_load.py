"""Initial load: normalize a full flat extract into four new tables."""

from pyspark.sql import DataFrame

from tillbook.model import LOADED_COLUMNS
from tillbook.operators.conform import get_invalid_rows, get_valid_rows
from tillbook.operators.normalize import normalize
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse


def run_initial_load(
    extract: DataFrame, warehouse: Warehouse, rejected_path: str
) -> None:
    """Create the tables and load all valid rows in a single batch.

    Unlike a daily load, this quarantines invalid rows with their validation errors and continues.
    The tables are published only after primary key, not-null and foreign key checks pass. Raises
    ``ValueError`` if the warehouse is not empty.
    """
    if non_empty_tables := [
        name for name, df in warehouse.read().items() if not df.isEmpty()
    ]:
        raise ValueError(
            f"a first load needs empty tables; these hold rows: {', '.join(non_empty_tables)}"
        )
    valid_rows, _ = run_concurrently(
        extract.sparkSession,
        lambda: materialize(
            get_valid_rows(extract.selectExpr("line_no", *LOADED_COLUMNS))
        ),
        lambda: get_invalid_rows(extract).write.parquet(rejected_path),
    )
    warehouse.replace_checked(normalize(valid_rows))
