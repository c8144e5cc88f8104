"""Shared pieces of the plain-SQL statements that restate what a query returns.

Each query module keeps, beside its Spark code, a SQL text (DuckDB dialect,
over the input tables registered as views under their own names) that states
the same result declaratively. Tests run both and compare. These fragments
are the parsing rules the statements share.
"""

# Localized day text → DATE; null unless the text is a real calendar day.
CN_DAY = """(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}年[0-9]{{1,2}}月[0-9]{{1,2}}日')
  THEN TRY_CAST(regexp_extract({c}, '^([0-9]{{4}})', 1) || '-'
       || lpad(regexp_extract({c}, '年([0-9]+)月', 1), 2, '0') || '-'
       || lpad(regexp_extract({c}, '月([0-9]+)日', 1), 2, '0') AS DATE) END)"""

# Temperature text → INTEGER after removing every ℃.
CELSIUS_INT = """(CASE WHEN regexp_full_match(replace({c}, '℃', ''), '-?[0-9]+')
  THEN TRY_CAST(replace({c}, '℃', '') AS INTEGER) END)"""

# Amount text → BIGINT after removing every comma.
GROUPED_BIGINT = """(CASE WHEN regexp_full_match(replace({c}, ',', ''), '-?[0-9]+')
  THEN TRY_CAST(replace({c}, ',', '') AS BIGINT) END)"""

# Outer ASCII white space and ideographic spaces removed from a label.
TRIMMED = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\v　]+|[ \\t\\n\\r\\f\\v　]+$', '', 'g')"

# Dish id from a per-dish file path.
DISH_ID = "TRY_CAST(regexp_extract({c}, 'dish_([0-9]+)', 1) AS BIGINT)"

# Receipt open time yyyy/MM/dd HH:mm → TIMESTAMP; null unless a real date-time.
TICKET_TIME = """(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
  THEN TRY_STRPTIME({c}, '%Y/%m/%d %H:%M') END)"""


def cn_day(c: str) -> str:
    return CN_DAY.format(c=c)


def celsius_int(c: str) -> str:
    return CELSIUS_INT.format(c=c)


def grouped_bigint(c: str) -> str:
    return GROUPED_BIGINT.format(c=c)


def trimmed(c: str) -> str:
    return TRIMMED.format(c=c)


def dish_id(c: str = "file_name") -> str:
    return DISH_ID.format(c=c)


def ticket_time(c: str) -> str:
    return TICKET_TIME.format(c=c)


# Valid per-dish rows: a real day and a series key.
VALID_DISH_ROWS = f"""valid AS (
  SELECT *, {dish_id()} AS dish_id, {cn_day('date_text')} AS day
  FROM dish_days
  WHERE {cn_day('date_text')} IS NOT NULL)"""

# Lagged 3-, 7- and 15-day stats of valid per-dish rows, one row per input row.
TRAILING_STATS_BODY = """daily AS (
  SELECT store_id, dish_id, day, SUM(amount) AS s, COUNT(amount) AS c, COUNT(*) AS r
  FROM valid GROUP BY ALL),
feats AS (
  SELECT store_id, dish_id, day,
    SUM(s) OVER w3 AS sum_3d, SUM(s) OVER w3 / NULLIF(SUM(c) OVER w3, 0) AS mean_3d,
    SUM(s) OVER w7 AS sum_7d, SUM(s) OVER w7 / NULLIF(SUM(c) OVER w7, 0) AS mean_7d,
    SUM(s) OVER w15 AS sum_15d, SUM(s) OVER w15 / NULLIF(SUM(c) OVER w15, 0) AS mean_15d,
    SUM(r) OVER w3 AS r3
  FROM daily
  WINDOW w3 AS (PARTITION BY store_id, dish_id ORDER BY day
                RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w7 AS (PARTITION BY store_id, dish_id ORDER BY day
                RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING),
         w15 AS (PARTITION BY store_id, dish_id ORDER BY day
                RANGE BETWEEN INTERVAL 16 DAYS PRECEDING AND INTERVAL 2 DAYS PRECEDING)),
stats AS (
  SELECT v.store_id, v.dish_id, v.day, v.amount,
         f.sum_3d, f.mean_3d, f.sum_7d, f.mean_7d, f.sum_15d, f.mean_15d
  FROM valid v JOIN feats f USING (store_id, dish_id, day)
  WHERE f.r3 > 0)"""


# Label columns indexed by frequency.
LABEL_COLUMNS = ("day_weather", "night_weather", "wind", "is_workday", "is_holiday")


def unpivot_labels_sql(source: str, keys: str) -> str:
    parts = [f"SELECT {keys}'{c}' AS column_name, {trimmed(c)} AS label FROM {source}" for c in LABEL_COLUMNS]
    return "\nUNION ALL ".join(parts)


def vocab_sql(source: str, keys: str) -> str:
    part = f"PARTITION BY {keys}column_name" if keys else "PARTITION BY column_name"
    return f"""(SELECT *, CAST(ROW_NUMBER() OVER ({part} ORDER BY label_count DESC, label) - 1 AS INTEGER)
            AS label_index FROM (
  SELECT {keys}column_name, label, COUNT(*) AS label_count
  FROM ({unpivot_labels_sql(source, keys)}) WHERE label IS NOT NULL GROUP BY ALL))"""


def index_joins(vocab: str, keys: tuple[str, ...] = (), rows_alias: str = "r") -> tuple[str, str]:
    """Select list of the five ``*_idx`` columns and the joins that look them up."""
    joins, cols = [], []
    for i, c in enumerate(LABEL_COLUMNS):
        a = f"v{i}"
        on = " ".join(f"AND {a}.{k} = {rows_alias}.{k}" for k in keys)
        joins.append(f"LEFT JOIN {vocab} {a} ON {a}.column_name = '{c}' "
                     f"AND {a}.label = {trimmed(rows_alias + '.' + c)} {on}")
        cols.append(f"CAST({a}.label_index AS DOUBLE) AS {c}_idx")
    return ", ".join(cols), " ".join(joins)
