"""Reference SQL for the catalog queries, for DuckDB over the landed tables.

Each constant states, in plain SQL over views named after the landed tables
(``quote_rows``, ``constituents``, ...), what the query of the same name in
``tickwise.plans.catalog`` returns with its default parameters.  The tests
run both and compare.  The SQL is written for clarity, not speed.
"""

from __future__ import annotations

# Characters trimmed from both ends of a code: space, tab, LF, CR, FF, VT.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_NORM = "upper(trim({c}, " + _WS + "))"


def _norm(col: str) -> str:
    return _NORM.format(c=col)


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _day(text: str) -> str:
    return (
        f"CAST(coalesce(CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN try_strptime({text}, '%Y%m%d') END, "
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d') END) AS DATE)"
    )


_SLICE_RANGE = r"_([0-9-]{8,10})_([0-9-]{8,10})\.[A-Za-z]+$"

CLEAN_ROWS_CTE = f"""
clean_rows AS (
  SELECT {_norm('code')} AS code, trade_date,
         {_nan('amt')} AS amt, {_nan('chg')} AS chg, {_nan('high')} AS high, {_nan('low')} AS low,
         {_nan('close')} AS close, trade_status, {_nan('limit_up_price')} AS limit_up_price,
         CAST({_nan('limit_flag')} AS INTEGER) AS limit_flag, source_path, run_id, loaded_at,
         {_day("regexp_extract(source_path, '" + _SLICE_RANGE + "', 2)")} AS slice_end
  FROM quote_rows
  WHERE trade_date IS NOT NULL AND {_norm('code')} <> ''
)"""

CONSOLIDATED_CTE = (
    CLEAN_ROWS_CTE
    + """,
ranked_rows AS (
  SELECT *, row_number() OVER (PARTITION BY code, trade_date
                               ORDER BY slice_end DESC NULLS LAST, source_path DESC,
                                        amt DESC NULLS LAST, chg DESC NULLS LAST, high DESC NULLS LAST,
                                        low DESC NULLS LAST, close DESC NULLS LAST, trade_status DESC NULLS LAST,
                                        limit_up_price DESC NULLS LAST, limit_flag DESC NULLS LAST) AS rn
  FROM clean_rows
),
consolidated AS (
  SELECT code, trade_date, amt, chg, high, low, close, trade_status, limit_up_price, limit_flag, source_path
  FROM ranked_rows WHERE rn = 1
)"""
)

LABELLED_CTE = f"""
labelled AS (
  SELECT {_norm('c.code')} AS code, c.sector_id, c.sec_name, c.as_of, l.sector_name, l.sector_kind
  FROM constituents c JOIN sector_labels l ON c.sector_id = l.sector_id
)"""

PREPARED_CTE = (
    "WITH "
    + CONSOLIDATED_CTE
    + ","
    + LABELLED_CTE
    + """,
allowed AS (
  SELECT code FROM labelled WHERE sector_kind = 'industry'
  GROUP BY code HAVING NOT bool_or(sec_name IS NULL OR sec_name LIKE '%ST%')
),
industry AS (
  SELECT code, sector_name AS sector, max(sec_name) AS sec_name
  FROM labelled WHERE sector_kind = 'industry' GROUP BY code, sector_name
),
prepared AS (
  SELECT code, trade_date, amt, chg, high, low, close, trade_status, limit_up_price, limit_flag,
         CAST(floor(coalesce(amt, 0) / 1e6 + 0.5) AS BIGINT) AS cents,
         CAST(floor(coalesce(amt, 0) / 1e6 + 0.5) AS BIGINT) / 100.0 AS amount
  FROM consolidated
  WHERE trade_date > DATE '2024-12-01' AND trade_date <= DATE '2024-12-31'
    AND code IN (SELECT code FROM allowed)
),
trading AS (SELECT * FROM prepared WHERE trade_status = '交易')
"""
)

_BREADTH = """count(*) FILTER (WHERE chg > 0) AS up, count(*) FILTER (WHERE chg < 0) AS down,
       count(*) FILTER (WHERE chg = 0) AS flat, sum(cents) / 100.0 AS amount"""

QUARANTINED_QUOTE_ROWS_SQL = f"""
SELECT source_path, code, trade_date,
       CASE WHEN trade_date IS NULL THEN 'null_date' ELSE 'empty_code' END AS reason
FROM quote_rows
WHERE trade_date IS NULL OR {_norm('code')} = '' OR code IS NULL
"""

CONSOLIDATE_QUOTES_SQL = "WITH " + CONSOLIDATED_CTE + "\nSELECT * FROM consolidated"

PREPARED_QUOTES_SQL = (
    PREPARED_CTE
    + """SELECT code, trade_date, amt, chg, high, low, close, trade_status, limit_up_price, limit_flag, amount
FROM prepared"""
)

PRICE_DIRECTION_SQL = (
    PREPARED_CTE
    + """SELECT code, trade_date, chg, amount,
       CASE WHEN chg > 0 THEN '上涨' WHEN chg < 0 THEN '下跌' ELSE '平' END AS direction
FROM trading WHERE chg IS NOT NULL"""
)

MARKET_BREADTH_SQL = PREPARED_CTE + f"SELECT trade_date, {_BREADTH}\nFROM trading GROUP BY trade_date"

INDEX_BREADTH_SQL = (
    PREPARED_CTE
    + f"""SELECT trade_date, {_BREADTH}, '大盘' AS label
FROM trading WHERE code IN (SELECT code FROM labelled WHERE sector_kind = 'index')
GROUP BY trade_date"""
)

INDUSTRY_BREADTH_SQL = (
    PREPARED_CTE
    + f"""SELECT i.sector, t.trade_date, {_BREADTH}
FROM trading t JOIN industry i ON t.code = i.code
GROUP BY i.sector, t.trade_date"""
)

INDUSTRY_TOTALS_SQL = (
    PREPARED_CTE
    + f"""SELECT i.sector, {_BREADTH}
FROM trading t JOIN industry i ON t.code = i.code
GROUP BY i.sector"""
)

SINGLE_INDUSTRY_BREADTH_SQL = (
    PREPARED_CTE
    + f"""SELECT t.trade_date, {_BREADTH}
FROM trading t JOIN industry i ON t.code = i.code
WHERE i.sector = '信息技术'
GROUP BY t.trade_date"""
)

BOARD_BREADTH_SQL = (
    PREPARED_CTE
    + f"""SELECT b.board, t.trade_date, {_BREADTH}
FROM trading t
JOIN (SELECT DISTINCT code, sector_name AS board FROM labelled WHERE sector_kind = 'board') b ON t.code = b.code
GROUP BY b.board, t.trade_date"""
)

TRADING_DAYS_SQL = PREPARED_CTE + "SELECT DISTINCT trade_date FROM trading"

INDUSTRY_LIST_SQL = (
    "WITH "
    + LABELLED_CTE
    + """
SELECT sector_name AS sector, count(DISTINCT code) AS members
FROM labelled WHERE sector_kind = 'industry' GROUP BY sector_name"""
)

_LAST_POLLS = """
last_polls AS (
  SELECT *, count(*) OVER (PARTITION BY code, day) AS polls,
         row_number() OVER (PARTITION BY code, day ORDER BY snap_ts DESC, snap_id DESC) AS rn
  FROM (SELECT *, CAST(timezone('UTC', snap_ts) AS DATE) AS day FROM snapshots)
)"""

LATEST_SNAPSHOTS_SQL = (
    "WITH "
    + _LAST_POLLS
    + """
SELECT code, day, snap_id, snap_ts, chg, volume, trade_status, polls FROM last_polls WHERE rn = 1"""
)

SNAPSHOT_BREADTH_SQL = (
    "WITH "
    + LABELLED_CTE
    + f""",
polls AS (
  SELECT snap_id, {_norm('code')} AS code, snap_ts, chg, volume, trade_status,
         CAST(timezone('UTC', snap_ts) AS DATE) AS day
  FROM snapshots
),
final AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY snap_ts DESC, snap_id DESC) AS rn
  FROM polls
  WHERE day = DATE '2024-12-31' AND code IN (SELECT code FROM labelled WHERE sector_kind = 'board')
)
SELECT DATE '2024-12-31' AS snap_date,
       count(*) FILTER (WHERE chg > 0) AS up, count(*) FILTER (WHERE chg < 0) AS down,
       count(*) FILTER (WHERE chg = 0) AS flat, coalesce(sum(coalesce(volume, 0)), 0) AS volume
FROM final WHERE rn = 1 AND trade_status = '交易'"""
)

BUILD_MEMBERSHIP_SQL = (
    "WITH "
    + LABELLED_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, sector_id ORDER BY as_of DESC, sec_name DESC NULLS LAST) AS rn
  FROM labelled
)
SELECT code, sec_name, sector_name AS sector, sector_kind AS kind FROM ranked WHERE rn = 1"""
)

SPECIAL_TREATMENT_CODES_SQL = (
    "WITH "
    + LABELLED_CTE
    + """
SELECT code, CASE WHEN bool_or(sec_name IS NULL) THEN 'null_name' ELSE 'st_name' END AS reason
FROM labelled WHERE sector_kind = 'industry'
GROUP BY code HAVING bool_or(sec_name IS NULL OR sec_name LIKE '%ST%')"""
)

UNLISTED_QUOTE_CODES_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + ","
    + LABELLED_CTE
    + """
SELECT code, count(*) AS rows FROM consolidated
WHERE code NOT IN (SELECT code FROM labelled WHERE sector_kind = 'industry')
GROUP BY code"""
)

LIMIT_UP_ROWS_SQL = (
    PREPARED_CTE
    + """SELECT p.code, p.trade_date, i.sec_name, i.sector, p.close, p.limit_up_price
FROM prepared p JOIN industry i ON p.code = i.code WHERE p.limit_flag = 1"""
)

BROKEN_LIMITS_SQL = (
    PREPARED_CTE
    + """SELECT code, trade_date, high, close, limit_up_price
FROM prepared WHERE high = limit_up_price AND close < limit_up_price"""
)

LIMIT_UPS_PER_CODE_SQL = (
    PREPARED_CTE + "SELECT code, count(*) AS limit_ups FROM prepared WHERE limit_flag = 1 GROUP BY code"
)

_SINGLES = """,
singles AS (
  SELECT code, min(trade_date) AS trade_date FROM prepared WHERE limit_flag = 1
  GROUP BY code HAVING count(*) = 1
)
"""

SINGLE_LIMIT_UPS_SQL = (
    PREPARED_CTE
    + _SINGLES
    + "SELECT s.code, s.trade_date, i.sector FROM singles s JOIN industry i ON s.code = i.code"
)

# Runs of consecutive limit-up rows: the row number among all of a code's
# rows minus the row number among its limit-up rows is constant in a run.
_RUNS = """,
numbered AS (
  SELECT code, trade_date, coalesce(limit_flag = 1, false) AS is_limit,
         row_number() OVER (PARTITION BY code ORDER BY trade_date) AS rn,
         lead(trade_date) OVER (PARTITION BY code ORDER BY trade_date) AS next_date
  FROM prepared
),
islands AS (
  SELECT code, trade_date, next_date,
         rn - row_number() OVER (PARTITION BY code ORDER BY trade_date) AS grp
  FROM numbered WHERE is_limit
),
runs AS (
  SELECT code, trade_date, next_date, grp,
         min(trade_date) OVER (PARTITION BY code, grp) AS streak_start,
         max(trade_date) OVER (PARTITION BY code, grp) AS streak_end,
         CAST(count(*) OVER (PARTITION BY code, grp) AS INTEGER) AS streak_length,
         CAST(row_number() OVER (PARTITION BY code, grp ORDER BY trade_date) AS INTEGER) AS height
  FROM islands
)
"""

STREAK_ROWS_SQL = (
    PREPARED_CTE
    + _RUNS
    + "SELECT code, trade_date, streak_start, streak_length FROM runs WHERE streak_length >= 2"
)

LIMIT_UP_STREAKS_SQL = (
    PREPARED_CTE
    + _RUNS
    + """SELECT code, streak_start, max(streak_end) AS streak_end, max(streak_length) AS streak_length,
       max(CASE WHEN trade_date = streak_end THEN next_date END) AS broken_at
FROM runs WHERE streak_length >= 2 GROUP BY code, grp, streak_start"""
)

STREAK_LADDER_SQL = (
    PREPARED_CTE + _RUNS + "SELECT trade_date, height, count(*) AS codes FROM runs GROUP BY trade_date, height"
)

LIMIT_UP_FOLLOW_THROUGH_SQL = (
    PREPARED_CTE
    + _RUNS
    + """, following AS (
  SELECT code, trade_date, close, lead(trade_status) OVER w AS next_status, lead(limit_flag) OVER w AS next_flag,
         lead(close) OVER w AS next_close
  FROM prepared WINDOW w AS (PARTITION BY code ORDER BY trade_date)
)
SELECT height, count(*) AS followed, count(*) FILTER (WHERE next_flag = 1) AS continued,
       avg(CASE WHEN close > 0 THEN next_close / close - 1 END) AS mean_return
FROM runs JOIN following USING (code, trade_date) WHERE next_status = '交易' GROUP BY height"""
)

DAILY_LIMIT_SUMMARY_SQL = (
    PREPARED_CTE
    + """, daily AS (
  SELECT trade_date, count(*) FILTER (WHERE limit_flag = 1) AS limit_ups,
         count(*) FILTER (WHERE high = limit_up_price AND close < limit_up_price) AS broken
  FROM prepared GROUP BY trade_date
)
SELECT trade_date, limit_ups, broken,
       CASE WHEN limit_ups + broken > 0 THEN limit_ups / (limit_ups + broken) END AS hold_ratio
FROM daily"""
)

LIMIT_UPS_PER_INDUSTRY_SQL = (
    PREPARED_CTE
    + """SELECT i.sector, count(*) AS limit_up_days
FROM prepared p JOIN industry i ON p.code = i.code WHERE p.limit_flag = 1 GROUP BY i.sector"""
)

SINGLE_LIMIT_UPS_PER_INDUSTRY_SQL = (
    PREPARED_CTE
    + _SINGLES
    + "SELECT i.sector, count(*) AS single_days FROM singles s JOIN industry i ON s.code = i.code GROUP BY i.sector"
)

STREAK_DAYS_PER_INDUSTRY_SQL = (
    PREPARED_CTE
    + _RUNS
    + """SELECT i.sector, count(*) AS streak_days
FROM runs r JOIN industry i ON r.code = i.code WHERE r.streak_length >= 2 GROUP BY i.sector"""
)

LIMIT_UP_REPORT_SQL = (
    PREPARED_CTE
    + _SINGLES
    + _RUNS
    + """, per_day AS (
  SELECT p.code, p.trade_date,
         p.code IN (SELECT code FROM singles) AS is_single,
         EXISTS (SELECT 1 FROM runs r WHERE r.code = p.code AND r.trade_date = p.trade_date
                 AND r.streak_length >= 2) AS in_streak
  FROM prepared p WHERE p.limit_flag = 1
)
SELECT i.sector, count(*) AS limit_up_days, count(*) FILTER (WHERE is_single) AS single_days,
       count(*) FILTER (WHERE in_streak) AS streak_days
FROM per_day d JOIN industry i ON d.code = i.code GROUP BY i.sector"""
)

_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

LISTING_CTE = rf"""
listing AS (
  SELECT path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS name FROM slice_files
),
listing_parts AS (
  SELECT *,
         regexp_full_match(name, '[0-9]{{6}}\.[A-Z]{{2}}_[0-9]{{8}}_[0-9]{{8}}\.csv') AS compact,
         regexp_full_match(name, '[0-9]{{6}}\.[A-Z]{{2}}_{_DATE_RE}_{_DATE_RE}\.csv') AS dashed,
         split_part(name, '_', 1) AS file_code, split_part(name, '_', 2) AS s_text,
         replace(split_part(name, '_', 3), '.csv', '') AS e_text
  FROM listing
),
listing_dated AS (
  SELECT *,
         CAST(CASE WHEN compact THEN try_strptime(s_text, '%Y%m%d') WHEN dashed THEN try_strptime(s_text, '%Y-%m-%d') END AS DATE) AS start_date,
         CAST(CASE WHEN compact THEN try_strptime(e_text, '%Y%m%d') WHEN dashed THEN try_strptime(e_text, '%Y-%m-%d') END AS DATE) AS end_date
  FROM listing_parts
),
manifest AS (
  SELECT path, file_code AS code, start_date, end_date, modified_at, size_bytes
  FROM listing_dated
  WHERE (compact OR dashed) AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
)"""

SLICE_MANIFEST_SQL = "WITH " + LISTING_CTE + "\nSELECT path, code, start_date, end_date, modified_at FROM manifest"

STRAY_FILES_SQL = (
    "WITH "
    + LISTING_CTE
    + """
SELECT l.path, l.size_bytes, CASE WHEN m.path IS NULL THEN 'bad_name' ELSE 'empty' END AS reason
FROM listing l LEFT JOIN manifest m ON l.path = m.path
WHERE m.path IS NULL OR l.size_bytes = 0"""
)


def _parse_arg(col: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d') "
        f"WHEN regexp_full_match({col}, '{_DATE_RE}') THEN try_strptime({col}, '%Y-%m-%d') END AS DATE)"
    )


RUN_WINDOWS_SQL = f"""
WITH parsed AS (
  SELECT run_id, start_arg, end_arg, {_parse_arg('start_arg')} AS s_p, {_parse_arg('end_arg')} AS e_p,
         CAST(timezone('UTC', started_at) AS DATE) AS started_day
  FROM landing_runs
), ends AS (
  SELECT *, CASE WHEN end_arg IS NULL THEN started_day ELSE e_p END AS end_date FROM parsed
)
SELECT run_id,
       CASE WHEN start_arg IS NULL THEN CAST(end_date - INTERVAL 30 DAY AS DATE) ELSE s_p END AS start_date,
       end_date,
       (start_arg IS NULL OR s_p IS NOT NULL) AND (end_arg IS NULL OR e_p IS NOT NULL) AS valid
FROM ends
"""

_PLAN_CTE = (
    "WITH "
    + LISTING_CTE
    + ","
    + LABELLED_CTE
    + """,
universe AS (SELECT DISTINCT code FROM labelled WHERE sector_kind = 'board'),
last_end AS (SELECT upper(code) AS code, max(end_date) AS last_end FROM manifest GROUP BY 1),
plan AS (
  SELECT u.code,
         CASE WHEN l.last_end IS NULL THEN DATE '2024-12-01' ELSE least(l.last_end, DATE '2024-12-01') END AS plan_start,
         CASE WHEN l.last_end IS NULL THEN DATE '2024-12-31' ELSE greatest(l.last_end, DATE '2024-12-31') END AS plan_end,
         l.last_end
  FROM universe u LEFT JOIN last_end l ON u.code = l.code
),
pending AS (
  SELECT code, plan_start, plan_end FROM plan p
  WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE upper(m.code) = p.code
                    AND m.start_date = p.plan_start AND m.end_date = p.plan_end)
)"""
)

REFRESH_PLAN_SQL = _PLAN_CTE + "\nSELECT code, plan_start, plan_end, last_end FROM plan"

PENDING_SLICES_SQL = _PLAN_CTE + "\nSELECT * FROM pending"

MISSING_CODES_SQL = _PLAN_CTE + "\nSELECT code FROM universe WHERE code NOT IN (SELECT upper(code) FROM manifest)"

EXTRACTED_ROWS_SQL = (
    _PLAN_CTE
    + ","
    + CONSOLIDATED_CTE
    + """
SELECT p.code, p.plan_start, p.plan_end, c.trade_date, c.amt, c.chg, c.high, c.low, c.close,
       c.trade_status, c.limit_up_price, c.limit_flag
FROM pending p JOIN consolidated c ON p.code = c.code
WHERE c.trade_date BETWEEN p.plan_start AND p.plan_end"""
)

RESTATED_QUOTES_SQL = f"""
WITH rows AS (
  SELECT {_norm('code')} AS code, trade_date, {_nan('amt')} AS amt, {_nan('chg')} AS chg, {_nan('high')} AS high,
         {_nan('low')} AS low, {_nan('close')} AS close, trade_status, {_nan('limit_up_price')} AS limit_up_price,
         {_nan('limit_flag')} AS limit_flag, source_path
  FROM quote_rows WHERE trade_date IS NOT NULL
), versions AS (
  SELECT code, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT code, trade_date, amt, chg, high, low, close, trade_status, limit_up_price, limit_flag FROM rows
  ) GROUP BY code, trade_date
), stats AS (
  SELECT code, trade_date, count(DISTINCT source_path) AS slices, min(amt) AS min_amt, max(amt) AS max_amt
  FROM rows GROUP BY code, trade_date
)
SELECT v.code, v.trade_date, v.versions, s.slices, s.min_amt, s.max_amt
FROM versions v JOIN stats s ON v.code = s.code AND v.trade_date = s.trade_date
WHERE v.versions >= 2
"""

DUPLICATE_LANDINGS_SQL = """
SELECT source_path, sum(n - 1) AS duplicated_rows
FROM (SELECT *, count(*) AS n FROM quote_rows GROUP BY ALL)
WHERE n >= 2 GROUP BY source_path
"""

SLICE_CODE_MISMATCHES_SQL = """
SELECT source_path, code, file_code, trade_date FROM (
  SELECT *, split_part(regexp_extract(source_path, '[^/]*$'), '_', 1) AS file_code FROM quote_rows
) WHERE code IS DISTINCT FROM file_code
"""

INSTRUMENT_ACTIVITY_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + """
SELECT code, min(trade_date) FILTER (WHERE trade_status IS NOT NULL) AS first_day,
       max(trade_date) FILTER (WHERE trade_status IS NOT NULL) AS last_day,
       count(*) FILTER (WHERE trade_status = '交易') AS trading_days,
       count(*) FILTER (WHERE trade_status IS NOT NULL AND trade_status <> '交易') AS halted_days,
       count(*) FILTER (WHERE trade_status IS NULL) AS unlisted_days
FROM consolidated GROUP BY code"""
)

# Brute force: every market day inside each code's span, minus stored days.
COVERAGE_GAPS_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + """,
market_days AS (SELECT DISTINCT trade_date FROM consolidated WHERE trade_status = '交易'),
spans AS (SELECT code, min(trade_date) AS lo, max(trade_date) AS hi FROM consolidated GROUP BY code)
SELECT s.code, m.trade_date FROM spans s JOIN market_days m ON m.trade_date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM consolidated c WHERE c.code = s.code AND c.trade_date = m.trade_date)"""
)

SUSPENSION_SPELLS_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + """,
known AS (
  SELECT code, trade_date, trade_status, trade_status = '交易' AS trading,
         row_number() OVER (PARTITION BY code ORDER BY trade_date) AS rn
  FROM consolidated WHERE trade_status IS NOT NULL
),
halted AS (
  SELECT *, rn - row_number() OVER (PARTITION BY code ORDER BY trade_date) AS grp FROM known WHERE NOT trading
)
SELECT code, min(trade_date) AS spell_start, max(trade_date) AS spell_end, CAST(count(*) AS INTEGER) AS days,
       arg_min(trade_status, trade_date) AS status
FROM halted GROUP BY code, grp"""
)

_SLICES = f"""
slices AS (
  SELECT source_path, split_part(regexp_extract(source_path, '[^/]*$'), '_', 1) AS code,
         {_day("regexp_extract(source_path, '" + _SLICE_RANGE + "', 2)")} AS slice_end,
         max(loaded_at) AS loaded_at
  FROM quote_rows GROUP BY source_path
)"""

# Brute force: compare every pair of slices of a code.
LATE_SLICES_SQL = (
    "WITH "
    + _SLICES
    + """
SELECT s.source_path, s.code, s.slice_end, s.loaded_at FROM slices s
WHERE EXISTS (SELECT 1 FROM slices o WHERE o.code = s.code AND o.slice_end > s.slice_end AND o.loaded_at < s.loaded_at)"""
)

UNLOADED_SLICES_SQL = (
    "WITH "
    + LISTING_CTE
    + """
SELECT path, code, start_date, end_date, size_bytes FROM manifest
WHERE path NOT IN (SELECT source_path FROM quote_rows)"""
)

SUPERSEDED_SLICES_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + """
SELECT source_path AS path, count(*) AS rows,
       (SELECT max(f.size_bytes) FROM slice_files f WHERE f.path = source_path) AS size_bytes
FROM quote_rows WHERE source_path NOT IN (SELECT source_path FROM consolidated) GROUP BY source_path"""
)

RUN_SUMMARY_SQL = f"""
WITH landed AS (
  SELECT run_id, count(DISTINCT source_path) AS slices, count(*) AS rows, count(DISTINCT {_norm('code')}) AS codes,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM quote_rows GROUP BY run_id
)
SELECT r.run_id, r.status, coalesce(l.slices, 0) AS slices, coalesce(l.rows, 0) AS rows,
       coalesce(l.codes, 0) AS codes, l.first_loaded, l.last_loaded
FROM landing_runs r LEFT JOIN landed l ON r.run_id = l.run_id
"""

QUOTE_SNAPSHOT_MISMATCH_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + f""",
polls AS (
  SELECT {_norm('code')} AS code, CAST(timezone('UTC', snap_ts) AS DATE) AS day, chg, trade_status,
         row_number() OVER (PARTITION BY {_norm('code')}, CAST(timezone('UTC', snap_ts) AS DATE)
                            ORDER BY snap_ts DESC, snap_id DESC) AS rn
  FROM snapshots
)
SELECT p.code, p.day AS trade_date, p.chg AS snap_chg, c.chg AS quote_chg,
       p.trade_status AS snap_status, c.trade_status AS quote_status
FROM polls p JOIN consolidated c ON p.code = c.code AND p.day = c.trade_date
WHERE p.rn = 1 AND (p.chg IS DISTINCT FROM c.chg OR p.trade_status IS DISTINCT FROM c.trade_status)"""
)

BREADTH_REPORT_SQL = (
    PREPARED_CTE
    + f""", scopes AS (
  SELECT code, 'market' AS scope FROM allowed
  UNION ALL SELECT DISTINCT code, 'index' FROM labelled WHERE sector_kind = 'index'
  UNION ALL SELECT code, sector FROM industry
)
SELECT s.scope, t.trade_date, {_BREADTH}
FROM trading t JOIN scopes s ON t.code = s.code
GROUP BY s.scope, t.trade_date"""
)

_REPORT_AS_CTE = "WITH report AS (\n" + BREADTH_REPORT_SQL + "\n)"

BREADTH_SERIES_SQL = (
    _REPORT_AS_CTE
    + """
SELECT scope, trade_date, 'up' AS metric, CAST(up AS DOUBLE) AS value FROM report
UNION ALL SELECT scope, trade_date, 'down', CAST(down AS DOUBLE) FROM report
UNION ALL SELECT scope, trade_date, 'flat', CAST(flat AS DOUBLE) FROM report
UNION ALL SELECT scope, trade_date, 'amount', CAST(amount AS DOUBLE) FROM report"""
)

SERIES_SUMMARY_SQL = (
    "WITH series AS (\n"
    + BREADTH_SERIES_SQL
    + """
), ranked AS (
  SELECT *, first_value(trade_date) OVER (PARTITION BY scope, metric ORDER BY value DESC, trade_date) AS max_day,
         first_value(trade_date) OVER (PARTITION BY scope, metric ORDER BY value, trade_date) AS min_day
  FROM series
)
SELECT scope, metric, avg(value) AS mean, max(value) AS max_value, any_value(max_day) AS max_day,
       min(value) AS min_value, any_value(min_day) AS min_day
FROM ranked GROUP BY scope, metric"""
)

TURNOVER_SHARE_SQL = (
    "WITH totals AS (\n"
    + INDUSTRY_TOTALS_SQL
    + """
)
SELECT sector, up, down, flat, amount,
       CASE WHEN sum(amount) OVER () <> 0 THEN amount / sum(amount) OVER () END AS share
FROM totals"""
)

INDUSTRY_BREADTH_SHARE_SQL = (
    "WITH daily AS (\n"
    + INDUSTRY_BREADTH_SQL
    + """
)
SELECT sector, trade_date, CASE WHEN up + down + flat > 0 THEN up / (up + down + flat) END AS up_share,
       up - down AS net
FROM daily"""
)

QUOTES_PREVIEW_SQL = PREPARED_QUOTES_SQL + "\nORDER BY code, trade_date LIMIT 5"

EXPORT_INSTRUMENT_SLICES_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + """
SELECT code, DATE '2023-01-03' AS start_date, DATE '2024-12-31' AS end_date, trade_date, amt, chg, high, low,
       close, trade_status, limit_up_price, limit_flag
FROM consolidated WHERE trade_date BETWEEN DATE '2023-01-03' AND DATE '2024-12-31'"""
)

APPEND_QUOTES_SQL_SQL = (
    "WITH "
    + CONSOLIDATED_CTE
    + ","
    + LABELLED_CTE
    + """
SELECT code, trade_date, amt, chg, high, low, close, trade_status, limit_up_price, limit_flag
FROM consolidated WHERE code IN (SELECT code FROM labelled WHERE sector_kind = 'board')"""
)

STREAM_LIMIT_UP_ALERTS_SQL = (
    "WITH "
    + CLEAN_ROWS_CTE
    + ","
    + LABELLED_CTE
    + """,
allowed AS (
  SELECT code FROM labelled WHERE sector_kind = 'industry'
  GROUP BY code HAVING NOT bool_or(sec_name IS NULL OR sec_name LIKE '%ST%')
),
hits AS (
  SELECT code, trade_date, source_path, loaded_at,
         row_number() OVER (PARTITION BY code, trade_date ORDER BY loaded_at, source_path) AS rn
  FROM clean_rows WHERE limit_flag = 1 AND code IN (SELECT code FROM allowed)
)
SELECT code, trade_date, source_path, loaded_at FROM hits WHERE rn = 1"""
)

STREAM_SNAPSHOT_BREADTH_SQL = """
WITH polls AS (
  SELECT *, CAST(timezone('UTC', snap_ts) AS DATE) AS day FROM snapshots
), final AS (
  SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY snap_ts DESC, snap_id DESC) AS rn FROM polls
)
SELECT day AS snap_date,
       count(*) FILTER (WHERE trade_status = '交易' AND chg > 0) AS up,
       count(*) FILTER (WHERE trade_status = '交易' AND chg < 0) AS down,
       count(*) FILTER (WHERE trade_status = '交易' AND chg = 0) AS flat,
       coalesce(sum(coalesce(volume, 0)) FILTER (WHERE trade_status = '交易'), 0) AS volume
FROM final WHERE rn = 1 GROUP BY day
"""

STREAM_RUN_MONITOR_SQL = """
SELECT run_id, count(DISTINCT source_path) AS slices, count(*) AS rows, max(loaded_at) AS last_loaded
FROM quote_rows GROUP BY run_id
"""

RESTART_SUMMARY_SQL = (
    "WITH "
    + LABELLED_CTE
    + f""",
universe AS (SELECT DISTINCT code FROM labelled WHERE sector_kind = 'board'),
stopped AS (SELECT run_id FROM landing_runs WHERE status = 'failed' OR finished_at IS NULL),
landed AS (
  SELECT DISTINCT run_id, {_norm('code')} AS code FROM quote_rows
  WHERE {_norm('code')} IN (SELECT code FROM universe)
),
pairs AS (SELECT s.run_id, u.code FROM stopped s CROSS JOIN universe u),
missing AS (SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = p.run_id AND l.code = p.code)),
flagged AS (
  SELECT m.run_id, m.code,
         EXISTS (SELECT 1 FROM landing_runs r JOIN landed l ON l.run_id = r.run_id
                 WHERE r.restart_of = m.run_id AND l.code = m.code) AS restarted
  FROM missing m
)
SELECT s.run_id, (SELECT count(*) FROM universe) AS universe_codes,
       (SELECT count(*) FROM universe) - count(f.code) AS landed_codes,
       count(f.code) AS missing_codes,
       count(f.code) FILTER (WHERE f.restarted) AS restarted_codes,
       count(f.code) FILTER (WHERE NOT f.restarted) AS still_missing
FROM stopped s LEFT JOIN flagged f ON s.run_id = f.run_id
GROUP BY s.run_id"""
)

# Brute force: the last end of a slice's code is the maximum end over every
# slice of that code landed strictly earlier.
RUN_PLAN_AUDIT_SQL = f"""
WITH windows AS (
{RUN_WINDOWS_SQL}
),
slices AS (
  SELECT source_path, max(run_id) AS run_id, split_part(regexp_extract(source_path, '[^/]*$'), '_', 1) AS code,
         {_day("split_part(regexp_extract(source_path, '[^/]*$'), '_', 2)")} AS slice_start,
         {_day("regexp_extract(source_path, '" + _SLICE_RANGE + "', 2)")} AS slice_end,
         max(loaded_at) AS loaded_at
  FROM quote_rows GROUP BY source_path
),
audited AS (
  SELECT s.run_id, s.source_path, s.code, s.slice_start, s.slice_end,
         (SELECT max(o.slice_end) FROM slices o WHERE o.code = s.code AND o.loaded_at < s.loaded_at) AS last_end,
         w.start_date, w.end_date
  FROM slices s JOIN windows w ON s.run_id = w.run_id JOIN landing_runs r ON r.run_id = s.run_id
  WHERE w.end_date = CAST(r.started_at AT TIME ZONE 'UTC' AS DATE)
)
SELECT run_id, source_path, code, slice_start, slice_end, last_end,
       CASE WHEN last_end IS NULL THEN start_date ELSE least(last_end, start_date) END AS plan_start,
       CASE WHEN last_end IS NULL THEN end_date ELSE greatest(last_end, end_date) END AS plan_end,
       slice_start = (CASE WHEN last_end IS NULL THEN start_date ELSE least(last_end, start_date) END)
       AND slice_end = (CASE WHEN last_end IS NULL THEN end_date ELSE greatest(last_end, end_date) END) AS as_planned
FROM audited
"""


# Market breadth computed anew from the rows landed by the end of each landing day.
BREADTH_REVISIONS_SQL = (
    "WITH "
    + CLEAN_ROWS_CTE
    + ","
    + LABELLED_CTE
    + """,
allowed AS (
  SELECT code FROM labelled WHERE sector_kind = 'industry'
  GROUP BY code HAVING NOT bool_or(sec_name IS NULL OR contains(sec_name, 'ST'))
),
landed AS (
  SELECT *, CAST(epoch_us(loaded_at) // 86400000000 AS BIGINT) AS landed_day
  FROM clean_rows WHERE code IN (SELECT code FROM allowed)
),
days AS (SELECT DISTINCT landed_day AS as_of FROM landed),
versions AS (
  SELECT d.as_of, l.*, row_number() OVER (
           PARTITION BY d.as_of, code, trade_date
           ORDER BY slice_end DESC NULLS LAST, source_path DESC, amt DESC NULLS LAST, chg DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, trade_status DESC NULLS LAST,
                    limit_up_price DESC NULLS LAST, limit_flag DESC NULLS LAST) AS rn
  FROM days d JOIN landed l ON l.landed_day <= d.as_of
),
breadth AS (
  SELECT trade_date, as_of, count(*) FILTER (WHERE t AND chg > 0) AS up, count(*) FILTER (WHERE t AND chg < 0) AS down,
         count(*) FILTER (WHERE t AND chg = 0) AS flat,
         CAST(coalesce(sum(floor(coalesce(amt, 0) / 1e6 + 0.5)) FILTER (WHERE t), 0) AS BIGINT) AS cents
  FROM (SELECT *, coalesce(trade_status = '交易', false) AS t FROM versions WHERE rn = 1)
  GROUP BY trade_date, as_of
),
steps AS (
  SELECT *, lag((up, down, flat, cents)) OVER (PARTITION BY trade_date ORDER BY as_of) AS before FROM breadth
)
SELECT trade_date, CAST(DATE '1970-01-01' + CAST(as_of AS INTEGER) AS DATE) AS as_of, up, down, flat, cents / 100.0 AS amount
FROM steps WHERE (up, down, flat, cents) <> coalesce(before, (0, 0, 0, 0))"""
)
