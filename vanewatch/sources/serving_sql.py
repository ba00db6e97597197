"""SQL statements that push dashboard refresh queries down to the serving database."""

from collections.abc import Callable
from dataclasses import dataclass

# Most databases compare text exactly. These ignore trailing spaces or case, or cannot group by their text type.
_EXACT_TEXT_CASTS = {
    "derby": "CAST({} || '.' AS VARCHAR(32672))",
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
}
_LIMIT_CLAUSE_DIALECTS = ("clickhouse", "mariadb", "mysql", "sqlite")


@dataclass(frozen=True)
class SqlStatementBuilder:
    """Builds queries for one `table`. `product` is the SQL dialect, as named in the JDBC URL."""

    table: str
    product: str
    quoted: Callable[[str], str]

    def extent(self) -> str:
        start_col = self.quoted("window_start")
        return f"SELECT MIN({start_col}) AS oldest, MAX({start_col}) AS newest FROM {self.table}"

    def size(self) -> str:
        return f"SELECT COUNT(*) AS stored_rows FROM {self.table}"

    def newest_rows(self, limit: int) -> str:
        """Build a query for the latest rows, in whole windows so that Spark breaks ties, not the database collation."""
        start_col = self.quoted("window_start")
        limit_clause = (
            "LIMIT {}"
            if self.product in _LIMIT_CLAUSE_DIALECTS
            else "OFFSET 0 ROWS FETCH FIRST {} ROWS ONLY"
        )
        subquery = f"SELECT {start_col} FROM {self.table} ORDER BY {start_col} DESC {limit_clause.format(int(limit))}"
        return f"SELECT * FROM {self.table} WHERE {start_col} >= (SELECT MIN({start_col}) FROM ({subquery}) newest_starts)"

    def latest_rows(self) -> str:
        """Build a query for each city's rows in its latest window with a value, or its latest window if all are null."""
        start_col, city_col, value_col = map(
            self.quoted, ("window_start", "city", "avg_temp_c")
        )
        city_key = f"COALESCE({_EXACT_TEXT_CASTS.get(self.product, '{}').format(city_col)}, '')"
        is_city_null = f"CASE WHEN {city_col} IS NULL THEN 1 ELSE 0 END"
        return f"""
            SELECT served.* FROM {self.table} served JOIN (
              SELECT exact_name, is_unnamed, COALESCE(MAX(valued_start), MAX(any_start)) AS latest_start
              FROM (SELECT {city_key} AS exact_name, {is_city_null} AS is_unnamed, {start_col} AS any_start,
                           CASE WHEN {value_col} IS NOT NULL THEN {start_col} END AS valued_start FROM {self.table}) keyed
              GROUP BY exact_name, is_unnamed) cities
            ON {start_col} = latest_start AND {city_key} = exact_name AND {is_city_null} = is_unnamed"""
