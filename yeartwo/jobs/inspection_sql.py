"""DuckDB SQL equivalent of the delivery inspection summary, computed from the input tables."""

from yeartwo.jobs.load import INPUTS
from yeartwo.sources.schemas import PERSONAL_NAMES

DELIVERY_TOTALS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS input_name, count(*) AS n_records, coalesce(sum(lines), 0)::BIGINT AS n_lines,
               count(*) FILTER (lines > 1) AS multi_line_records, 0::BIGINT AS faults
        FROM (SELECT len(string_split(concat({", ".join(spec.without(*PERSONAL_NAMES).columns)}), chr(10))) AS lines
              FROM {spec.name})"""
    for spec in INPUTS
)
