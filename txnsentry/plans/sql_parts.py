"""SQL fragments shared by the reference queries.

The reference queries define expected results as simply as possible, even if that means brute force. They validate
the Spark queries on small tables and are not meant to run at scale.
"""

from collections.abc import Iterable, Sequence

from txnsentry.schema import COLUMNS, FEATURES, MEASURES, MONITORED_COLUMNS


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``{c}`` with the column name, and join the results."""
    return separator.join(template.replace("{c}", column) for column in columns)


def unpivot_finite_values(source: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``x``, keeping only finite values."""
    unpivot_sql = f"unnest({list(columns)}) AS column_name, unnest([{format_per_column('{c}::DOUBLE', columns)}]) AS x"
    return f"(SELECT * FROM (SELECT *, {unpivot_sql} FROM {source}) WHERE isfinite(x))"


def rank_finite_values(source: str, columns: Sequence[str]) -> str:
    """Build a subquery that ranks finite values per column (``place`` of ``n``). Columns with none get a null row."""
    return f"""(
        SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS place,
               count(x) OVER (PARTITION BY column_name) AS n
        FROM {names(columns)} LEFT JOIN {unpivot_finite_values(source, columns)} USING (column_name))"""


def summary(source: str, columns: Sequence[str]) -> str:
    """Build a query for the count, mean, standard deviation, min and max of each column."""
    return f"""
        SELECT column_name, {MOMENTS}, max(x) AS max_value
        FROM {names(columns)} LEFT JOIN {unpivot_finite_values(source, columns)} USING (column_name) GROUP BY column_name"""


def summary_by_group(source: str, columns: Sequence[str], group: str) -> str:
    """Build a query for each column's summary statistics, including quartiles, in groups 0 and 1."""
    return f"""
        SELECT {group}, column_name, {MOMENTS}, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT *, unnest([0, 1]) AS {group} FROM {names(columns)})
        LEFT JOIN {unpivot_finite_values(source, columns)} USING ({group}, column_name) GROUP BY 1, 2"""


def histogram(source: str, column: str, group: str) -> str:
    """Build a 50-bin histogram query for groups 0 and 1, each binned over its own range."""
    return f"""
        WITH cells AS (SELECT {group}, {column} AS x FROM {source} WHERE {group} IN (0, 1) AND isfinite({column})),
        ranges AS (SELECT {group}, min(x) AS lo, max(x) AS hi FROM cells GROUP BY 1),
        binned AS (SELECT {group}, x, if(lo = hi, 1, least(floor(50 * (x - lo) / (hi - lo)) + 1, 50))::INT AS bin_no
                   FROM cells JOIN ranges USING ({group}))
        SELECT {group}, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_lower,
               lo + bin_no * (hi - lo) / 50 AS bin_upper, count(x) AS n_rows
        FROM (SELECT *, unnest(range(1, if(lo = hi, 2, 51)))::INT AS bin_no FROM ranges)
        LEFT JOIN binned USING ({group}, bin_no) GROUP BY {group}, bin_no, lo, hi"""


def value_counts(source: str, keys: str = "") -> str:
    """Build a query for prediction and label value counts. Each grouping column in ``keys`` needs a trailing comma."""
    return f"""
        SELECT {keys} column_name, column_value, count(*) AS n_rows,
               (row_number() OVER (PARTITION BY {keys} column_name ORDER BY n_rows DESC, column_value))::INT AS place
        FROM (SELECT *, x::INT AS column_value FROM {unpivot_finite_values(source, ("is_anomaly", "class_label"))})
        GROUP BY {keys} column_name, column_value"""


def unit_deviation(features: Sequence[str]) -> str:
    """Build a query that divides each feature of the finite history rows by its sample standard deviation."""
    stddev_sql = format_per_column(
        "if(min({c}) < max({c}), stddev_samp({c}), NULL) AS {c}_deviation", features
    )
    return f"""
        SELECT txn_id, {format_per_column("coalesce({c} / {c}_deviation, 0) AS {c}", features)}
        FROM {FINITE_HISTORY}, (SELECT {stddev_sql} FROM {FINITE_HISTORY})"""


def names(columns: Sequence[str]) -> str:
    """Build a subquery with one ``column_name`` row per column."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def parse_number(expr: str) -> str:
    """Build an expression that parses decimal or scientific notation as a double, and anything else as null."""
    trimmed = trim(expr)
    return f"CASE WHEN regexp_full_match({trimmed}, '{NUMBER_PATTERN}') THEN try_cast({trimmed} AS DOUBLE) END"


def trim(expr: str) -> str:
    """Build an expression that strips leading and trailing spaces and tabs."""
    return f"trim({expr}, ' ' || chr(9))"


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def squared_distance(columns: Sequence[str]) -> str:
    """Build an expression for the squared Euclidean distance between rows aliased ``a`` and ``b``."""
    return format_per_column("(a.{c} - b.{c}) * (a.{c} - b.{c})", columns, " + ")


def flag_iqr_outliers(source: str) -> str:
    """Build a subquery that adds a 0/1 ``is_anomaly`` flag to ``source`` using the history's IQR bounds."""
    return f"(SELECT t.*, coalesce({IS_OUTLIER}, false)::INT AS is_anomaly FROM {source} t, {IQR_BOUNDS_WIDE})"


NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

ALL_COLUMNS = ", ".join(COLUMNS)
ALL_FEATURES = ", ".join(FEATURES)

IS_LABELLED = "class_label IN (0, 1)"
IS_COMPLETE = f"coalesce({format_per_column('NOT isnan({c})', MEASURES, ' AND ')} AND class_label IS NOT NULL, false)"
IS_FINITE = format_per_column("isfinite({c})", COLUMNS, " AND ")

FINITE_HISTORY = f"(SELECT * FROM txn_history WHERE {IS_FINITE})"
FINITE_FEED = f"(SELECT * FROM txn_feed WHERE {IS_FINITE})"
COMPLETE_FEED = f"(SELECT * FROM txn_feed WHERE {IS_COMPLETE})"
VALID_POINTS_FEED = f"(SELECT * FROM txn_feed WHERE {IS_FINITE} AND abs(time_s) <= 1e9)"

MOMENTS = "count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value"

N_FRAUD = f"{count_where('class_label = 1')} AS n_fraud"
N_FLAGGED = f"{count_where('is_anomaly = 1')} AS n_flagged"
N_CAUGHT = f"{count_where('is_anomaly = 1 AND class_label = 1')} AS n_caught"
DETECTION_METRICS = f"count(*) AS n_rows, {N_FRAUD}, {N_FLAGGED}, {N_CAUGHT}"

IQR_BOUNDS = f"""(
    SELECT column_name AS feature, count(x) AS n_values,
           min(x) FILTER (WHERE 4 * place >= n) AS q1, min(x) FILTER (WHERE 4 * place >= 3 * n) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {rank_finite_values("txn_history", MONITORED_COLUMNS)} GROUP BY column_name)"""

IQR_BOUNDS_WIDE = f"""(
    SELECT {format_per_column("max(lower_fence) FILTER (WHERE feature = '{c}') AS {c}_lower", MONITORED_COLUMNS)},
           {format_per_column("max(upper_fence) FILTER (WHERE feature = '{c}') AS {c}_upper", MONITORED_COLUMNS)}
    FROM {IQR_BOUNDS})"""

IS_OUT_OF_BOUNDS = "(CASE WHEN {c} IS NOT NULL THEN coalesce({c} < {c}_lower OR {c} > {c}_upper, false) END)"
IS_OUTLIER = f"({format_per_column(IS_OUT_OF_BOUNDS, MONITORED_COLUMNS, ' OR ')})"

AMOUNT_MOMENTS = "(SELECT avg(amount) AS mean, stddev_samp(amount) AS stddev FROM txn_history WHERE isfinite(amount))"
AMOUNT_ZSCORE = (
    "CASE WHEN isfinite(amount) AND stddev > 0 THEN (amount - mean) / stddev END"
)

HOUR = "CASE WHEN isfinite(time_s) THEN trunc(time_s % 86400 / 3600)::INT END"
PERIOD = f"""CASE WHEN {HOUR} BETWEEN 0 AND 5 THEN 'Night' WHEN {HOUR} BETWEEN 6 AND 11 THEN 'Morning'
                  WHEN {HOUR} BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END"""

POINT_TIME = "TIMESTAMP '2024-01-01' + to_microseconds(round(time_s * 1e6)::BIGINT)"
