"""Parse lines from manually maintained spreadsheets into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, split, trim, when

from daytally.functions.parsing import parse_count, parse_date, parse_money

# The parser for each field, in the order the fields appear in a line.
FIELD_PARSERS = {
    "date": parse_date,
    "projected_revenue": parse_money,
    "projected_attendance": parse_count,
    "actual_revenue": parse_money,
    "actual_attendance": parse_count,
}


def conform_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into five typed columns and add an ``accepted`` flag.

    Lines are split on every comma, even inside quotes. A field that fails to parse is null, as are all fields of
    a line with the wrong field count. A line is accepted if all five fields and ``location_id`` are non-null.
    """
    cells = when(size("cells") == len(FIELD_PARSERS), col("cells"))
    fields = {
        name: parse(trim(cells[index]))
        for index, (name, parse) in enumerate(FIELD_PARSERS.items())
    }
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("location_id", *FIELD_PARSERS))
    )
    return (
        lines.withColumn("cells", split("line_text", ","))
        .withColumns(fields)
        .withColumn("accepted", is_complete)
        .drop("cells")
    )
