"""Console previews of streaming output."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 10


def print_preview(title: str, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Print a title and the first ``num_rows`` rows. Print nothing if ``num_rows`` is 0."""
    if num_rows:
        print(f"--- {title} ---")
        df.show(num_rows, truncate=40)
