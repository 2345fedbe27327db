"""Reference SQL for DuckDB stating what the analyses return.

Each constant is a complete DuckDB query over views named after the tables
(``activity_records``, ``cell_grid``).  The test suite runs them next to the
Spark operators and compares the results; they are specifications, written for
clarity rather than speed, and are never used to compute results.
"""

# Clean rows: keyed rows, measures filled, one row per key with the greatest
# filled measure tuple (DuckDB, like Spark, orders NaN above every number).
_CLEAN = """
clean AS (
  SELECT cell_id, slot_ms, country_code, sms_in, sms_out, call_in, call_out, internet
  FROM (
    SELECT cell_id, slot_ms, country_code,
           coalesce(sms_in, 0.0) AS sms_in, coalesce(sms_out, 0.0) AS sms_out,
           coalesce(call_in, 0.0) AS call_in, coalesce(call_out, 0.0) AS call_out,
           coalesce(internet, 0.0) AS internet,
           row_number() OVER (
             PARTITION BY cell_id, slot_ms, country_code
             ORDER BY coalesce(sms_in, 0.0) DESC, coalesce(sms_out, 0.0) DESC,
                      coalesce(call_in, 0.0) DESC, coalesce(call_out, 0.0) DESC,
                      coalesce(internet, 0.0) DESC) AS rn
    FROM activity_records
    WHERE cell_id IS NOT NULL AND slot_ms IS NOT NULL AND country_code IS NOT NULL
  ) WHERE rn = 1
),
timed AS (
  SELECT *,
         DATE '1970-01-01' + CAST(floor(slot_ms / 86400000) AS INTEGER) AS date,
         CAST((((slot_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
         sms_in + sms_out + call_in + call_out + internet AS total
  FROM clean
),
daily AS (
  SELECT cell_id, date, sum(total) AS activity FROM timed GROUP BY cell_id, date
),
hourly AS (
  SELECT cell_id, date, hour, sum(total) AS activity FROM timed GROUP BY cell_id, date, hour
)"""


def _with(body: str) -> str:
    return "WITH " + _CLEAN.strip() + "\n" + body.strip()


def _band(x: str, low: bool = True) -> str:
    medium = f"WHEN {x} > 100 THEN 'medium' ELSE 'low'" if low else "ELSE 'medium'"
    return f"CASE WHEN isnan({x}) THEN 'Unknown' WHEN {x} > 500 THEN 'high' {medium} END"


def _flag(value: str, n: str, s: str, op: str = ">") -> str:
    return (
        f"CASE WHEN isnan({value}) OR isnan({s}) THEN 0 "
        f"WHEN {value} * {n} {op} {s} THEN 1 ELSE 0 END"
    )


_ROME = "timezone('Europe/Rome', to_timestamp(slot_ms / 1000.0))"

DEDUPLICATED_RECORDS_SQL = _with("SELECT * FROM clean")

TOTAL_ACTIVITY_SQL = """
SELECT cell_id, slot_ms, country_code,
       coalesce(sms_in, 0.0) + coalesce(sms_out, 0.0) + coalesce(call_in, 0.0)
       + coalesce(call_out, 0.0) + coalesce(internet, 0.0) AS total
FROM activity_records"""

CALENDAR_PARTS_SQL = """
SELECT cell_id, slot_ms, country_code,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(slot_ms / 86400000) AS INTEGER) AS d
      FROM activity_records)"""

UTC_DATE_HOUR_SQL = """
SELECT cell_id, slot_ms, country_code,
       DATE '1970-01-01' + CAST(floor(slot_ms / 86400000) AS INTEGER) AS date,
       CAST((((slot_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
FROM activity_records"""

HOURLY_USAGE_SQL = _with("SELECT * FROM hourly")

HOURLY_USAGE_ROME_DATE_UTC_HOUR_SQL = _with(f"""
SELECT cell_id, CAST({_ROME} AS DATE) AS date, hour, sum(total) AS activity
FROM timed GROUP BY ALL""")

LOCAL_TIME_HOURLY_USAGE_SQL = _with(f"""
SELECT cell_id, CAST({_ROME} AS DATE) AS date, CAST(hour({_ROME}) AS INTEGER) AS hour,
       sum(total) AS activity
FROM timed GROUP BY ALL""")

DAILY_PEAK_HOUR_SQL = _with("""
SELECT cell_id, date, hour AS peak_hour, activity FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id, date ORDER BY activity DESC, hour) AS rn
  FROM hourly) WHERE rn = 1""")

DAILY_PEAK_HOUR_ROME_DATE_SQL = _with(f"""
SELECT cell_id, date, hour AS peak_hour, activity FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id, date ORDER BY activity DESC, hour) AS rn
  FROM (SELECT cell_id, CAST({_ROME} AS DATE) AS date, hour, sum(total) AS activity
        FROM timed GROUP BY ALL)) WHERE rn = 1""")

DAILY_ACTIVITY_SQL = _with("SELECT * FROM daily")

DAILY_AVERAGE_ACTIVITY_SQL = _with("""
SELECT cell_id, date, sum(total) / count(*) AS average_activity FROM timed GROUP BY ALL""")

DAILY_CELL_RANK_SQL = _with("""
SELECT cell_id, date, activity,
       CAST(rank() OVER (PARTITION BY date ORDER BY activity DESC) AS INTEGER) AS rank
FROM daily""")

TOP_CELLS_PER_DAY_SQL = _with("""
SELECT * FROM (
  SELECT cell_id, date, activity,
         CAST(rank() OVER (PARTITION BY date ORDER BY activity DESC) AS INTEGER) AS rank
  FROM daily) WHERE rank <= 10""")

HOURLY_PEAK_SLOT_SQL = _with("""
SELECT cell_id, date, hour, slot_ms AS peak_slot_ms, activity FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id, date, hour
                               ORDER BY activity DESC, slot_ms) AS rn
  FROM (SELECT cell_id, date, hour, slot_ms, sum(total) AS activity FROM timed GROUP BY ALL))
WHERE rn = 1""")

CELL_HOUR_PROFILE_SQL = _with("""
SELECT cell_id, hour, count(*) AS days, avg(activity) AS mean_activity FROM hourly GROUP BY ALL""")

DAILY_CHANNEL_ACTIVITY_SQL = _with("""
SELECT cell_id, date, sum(sms_in + sms_out) AS sms, sum(call_in + call_out) AS calls,
       sum(internet) AS data
FROM timed GROUP BY ALL""")

CELL_ACTIVITY_SUMMARY_SQL = _with("""
SELECT d.cell_id, d.active_days, d.activity, d.activity / d.active_days AS mean_daily_activity,
       p.date AS peak_date, s.first_slot_ms, s.last_slot_ms
FROM (SELECT cell_id, count(*) AS active_days, sum(activity) AS activity
      FROM daily GROUP BY cell_id) d
JOIN (SELECT cell_id, date FROM (
        SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY activity DESC, date) AS rn
        FROM daily) WHERE rn = 1) p USING (cell_id)
JOIN (SELECT cell_id, min(slot_ms) AS first_slot_ms, max(slot_ms) AS last_slot_ms
      FROM clean GROUP BY cell_id) s USING (cell_id)""")

SLOT_COMPLETENESS_SQL = _with("""
SELECT cell_id, date, count(DISTINCT slot_ms) AS slots,
       count(DISTINCT CASE WHEN slot_ms % 600000 <> 0 THEN slot_ms END) AS off_grid_slots,
       (count(DISTINCT slot_ms)
        - count(DISTINCT CASE WHEN slot_ms % 600000 <> 0 THEN slot_ms END)) / 144.0
         AS completeness
FROM timed GROUP BY ALL""")

GRID_COVERAGE_GAPS_SQL = _with("""
SELECT g.cell_id, CAST(d.date AS DATE) AS date
FROM cell_grid g
CROSS JOIN generate_series(DATE '2025-10-13', DATE '2025-11-19', INTERVAL 1 DAY) AS d(date)
WHERE NOT EXISTS (SELECT 1 FROM timed t
                  WHERE t.cell_id = g.cell_id AND t.date = CAST(d.date AS DATE))""")

WEEKLY_MEAN_ACTIVITY_SQL = _with("""
SELECT cell_id, date_trunc('week', date)::DATE AS week_start,
       (date_trunc('week', date) + INTERVAL 7 DAY)::DATE AS week_end,
       avg(activity) AS weekly_mean, count(*) AS active_days
FROM daily GROUP BY ALL""")

_WEEKS = """
weeks AS (
  SELECT cell_id, date_trunc('week', date)::DATE AS week_start,
         (date_trunc('week', date) + INTERVAL 7 DAY)::DATE AS week_end,
         count(*) AS n, sum(activity) AS s, avg(activity) AS weekly_mean
  FROM daily GROUP BY ALL)"""

JOIN_WEEKLY_BASELINE_SQL = _with(f""", {_WEEKS.strip()}
SELECT d.cell_id, d.date, w.week_start, w.week_end, d.activity, w.weekly_mean
FROM daily d JOIN weeks w
  ON d.cell_id = w.cell_id AND date_trunc('week', d.date)::DATE = w.week_start""")

JOIN_EVERY_WEEK_SQL = _with(f""", {_WEEKS.strip()}
SELECT d.cell_id, d.date, w.week_start, w.week_end, d.activity, w.weekly_mean
FROM daily d JOIN weeks w ON d.cell_id = w.cell_id""")

WEEKLY_ANOMALIES_SQL = _with(f""", {_WEEKS.strip()}
SELECT d.cell_id, d.date, w.week_start, w.week_end, d.activity, w.weekly_mean,
       {_flag("d.activity", "w.n", "w.s")} AS anomalous
FROM daily d JOIN weeks w
  ON d.cell_id = w.cell_id AND date_trunc('week', d.date)::DATE = w.week_start""")

WEEKLY_ANOMALIES_EVERY_WEEK_BELOW_SQL = _with(f""", {_WEEKS.strip()}
SELECT d.cell_id, d.date, w.week_start, w.week_end, d.activity, w.weekly_mean,
       {_flag("d.activity", "w.n", "w.s", "<")} AS anomalous
FROM daily d JOIN weeks w ON d.cell_id = w.cell_id""")

DATA_TRANSFER_ANOMALIES_SQL = _with("""
, ddata AS (SELECT cell_id, date, sum(internet) AS activity FROM timed GROUP BY ALL),
wk AS (SELECT cell_id, date_trunc('week', date)::DATE AS week_start,
              count(*) AS n, sum(activity) AS s FROM ddata GROUP BY ALL)
SELECT d.cell_id, d.date, w.week_start, (w.week_start + INTERVAL 7 DAY)::DATE AS week_end,
       d.activity, w.s / w.n AS weekly_mean,
       CASE WHEN isnan(d.activity) OR isnan(w.s) THEN 0
            WHEN d.activity * w.n > w.s THEN 1 ELSE 0 END AS anomalous
FROM ddata d JOIN wk w
  ON d.cell_id = w.cell_id AND date_trunc('week', d.date)::DATE = w.week_start""")

TRAILING_WEEK_ANOMALIES_SQL = _with(f"""
SELECT a.cell_id, a.date, a.activity, sum(b.activity) / count(*) AS trailing_mean,
       count(*) AS days_in_window,
       {_flag("a.activity", "count(*)", "sum(b.activity)")} AS anomalous
FROM daily a JOIN daily b
  ON a.cell_id = b.cell_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.cell_id, a.date, a.activity""")

_HOUR_BASELINE = """
base AS (SELECT cell_id, hour, count(*) AS n, sum(activity) AS s FROM hourly GROUP BY ALL)"""

FLAG_ABOVE_HOUR_BASELINE_SQL = _with(f""", {_HOUR_BASELINE.strip()}
SELECT h.cell_id, h.date, h.hour, h.activity, b.s / b.n AS baseline,
       {_flag("h.activity", "b.n", "b.s")} AS flagged
FROM hourly h JOIN base b USING (cell_id, hour)""")

FLAG_BELOW_HOUR_BASELINE_SQL = _with(f""", {_HOUR_BASELINE.strip()}
SELECT h.cell_id, h.date, h.hour, h.activity, b.s / b.n AS baseline,
       {_flag("h.activity", "b.n", "b.s", "<")} AS flagged
FROM hourly h JOIN base b USING (cell_id, hour)""")

WEEK_OVER_WEEK_CHANGE_SQL = _with("""
, wk AS (SELECT cell_id, date_trunc('week', date)::DATE AS week_start, sum(total) AS activity
         FROM timed GROUP BY ALL)
SELECT a.cell_id, a.week_start, a.activity, p.activity AS previous_activity,
       a.activity - p.activity AS change
FROM wk a LEFT JOIN wk p ON a.cell_id = p.cell_id AND p.week_start = a.week_start - 7""")

COUNTRY_HOURLY_ACTIVITY_SQL = _with("""
SELECT country_code, date, hour, sum(total) AS activity FROM timed GROUP BY ALL""")

COUNTRY_CATEGORIES_SQL = _with(f"""
SELECT *, {_band("activity")} AS category FROM (
  SELECT country_code, date, hour, sum(total) AS activity FROM timed GROUP BY ALL)""")

COUNTRY_CATEGORIES_NO_LOW_SQL = _with(f"""
SELECT *, {_band("activity", low=False)} AS category FROM (
  SELECT country_code, date, hour, sum(total) AS activity FROM timed GROUP BY ALL)""")

COUNTRY_CHANNEL_CATEGORIES_SQL = _with(f"""
, per_hour AS (
  SELECT country_code, date, hour, sum(internet) AS data, sum(call_in + call_out) AS calls,
         sum(sms_in + sms_out) AS sms
  FROM timed GROUP BY ALL),
long AS (
  SELECT country_code, date, hour, 'data' AS channel, data AS activity FROM per_hour
  UNION ALL SELECT country_code, date, hour, 'calls', calls FROM per_hour
  UNION ALL SELECT country_code, date, hour, 'sms', sms FROM per_hour)
SELECT *, {_band("activity")} AS category FROM long""")

COUNTRY_DAILY_ACTIVITY_SQL = _with("""
SELECT country_code, date, sum(total) AS activity, count(DISTINCT cell_id) AS cells,
       count(*) AS records
FROM timed GROUP BY ALL""")

DAILY_COUNTRY_RANK_SQL = _with("""
SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY activity DESC) AS INTEGER) AS rank
FROM (SELECT country_code, date, sum(total) AS activity FROM timed GROUP BY ALL)""")

NETWORK_HOURLY_ACTIVITY_SQL = _with("""
SELECT date, hour, sum(total) AS activity, count(*) AS records, count(DISTINCT cell_id) AS cells
FROM timed GROUP BY ALL""")

NETWORK_PEAK_HOUR_SQL = _with("""
SELECT date, hour AS peak_hour, activity FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY activity DESC, hour) AS rn
  FROM (SELECT date, hour, sum(total) AS activity FROM timed GROUP BY ALL)) WHERE rn = 1""")

ACTIVITY_BANDS_SQL = _with(f"""
SELECT cell_id, slot_ms, country_code, total, {_band("total")} AS band FROM timed""")

ACTIVITY_BANDS_NO_LOW_SQL = _with(f"""
SELECT cell_id, slot_ms, country_code, total, {_band("total", low=False)} AS band FROM timed""")

DUPLICATE_CONFLICTS_SQL = """
SELECT cell_id, slot_ms, country_code, count(*) AS copies,
       count(DISTINCT struct_pack(a := sms_in, b := sms_out, c := call_in, d := call_out,
                                  e := internet)) AS versions,
       count(DISTINCT source_file) AS files
FROM activity_records
WHERE cell_id IS NOT NULL AND slot_ms IS NOT NULL AND country_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
SELECT date, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
       max(delay) AS max_delay_hours
FROM (SELECT DATE '1970-01-01' + CAST(floor(slot_ms / 86400000) AS INTEGER) AS date,
             (epoch_us(landed_at) / 1000.0 - (slot_ms + 600000)) / 3600000.0 AS delay
      FROM activity_records WHERE slot_ms IS NOT NULL)
GROUP BY date"""

MASKED_CELL_IDS_SQL = """
SELECT CASE WHEN cell_id IS NULL THEN NULL
            ELSE CAST(CAST(('0x' || md5(cell_id || 'fixture-salt')) AS UHUGEINT) AS VARCHAR)
       END AS cell_id,
       slot_ms, country_code, sms_in, sms_out, call_in, call_out, internet, source_file, landed_at
FROM activity_records"""

STORED_RECORDS_SQL = "SELECT * FROM activity_records"

CONFORMED_RECORDS_SQL = """
SELECT cell_id, slot_ms, country_code, sms_in, sms_out, call_in, call_out, internet
FROM activity_records"""

FILLED_RECORDS_SQL = """
SELECT cell_id, slot_ms, country_code,
       coalesce(sms_in, 0.0) AS sms_in, coalesce(sms_out, 0.0) AS sms_out,
       coalesce(call_in, 0.0) AS call_in, coalesce(call_out, 0.0) AS call_out,
       coalesce(internet, 0.0) AS internet, source_file, landed_at
FROM activity_records"""

CLEAN_RECORDS_BY_CELL_SQL = _with("SELECT * FROM clean ORDER BY cell_id, slot_ms, country_code")

FIRST_TEN_CLEAN_RECORDS_SQL = _with(
    "SELECT * FROM clean ORDER BY cell_id, slot_ms, country_code LIMIT 10"
)

CLEAN_RECORDS_WITH_DATE_SQL = _with("""
SELECT cell_id, slot_ms, country_code, sms_in, sms_out, call_in, call_out, internet, date
FROM timed""")

DAILY_ACTIVITY_BUSIEST_FIRST_SQL = _with("SELECT * FROM daily ORDER BY activity DESC, cell_id, date")

DAILY_ACTIVITY_QUIETEST_FIRST_SQL = _with("SELECT * FROM daily ORDER BY activity, cell_id, date")

DAILY_HOUR_PROFILE_SQL = _with(
    "SELECT cell_id, date, "
    + ", ".join(f"max(CASE WHEN hour = {h} THEN activity END) AS h{h:02d}" for h in range(24))
    + " FROM hourly GROUP BY cell_id, date"
)

# Hot grid cells per date and their connected regions, by recursive reachability
# over edge-adjacent hot cells; each region is named by its least
# (grid_row, grid_col) cell.
HOTSPOT_REGIONS_SQL = _with("""
, on_grid AS (
  SELECT d.cell_id, d.date, d.activity, g.grid_row, g.grid_col
  FROM daily d JOIN cell_grid g USING (cell_id)
),
means AS (SELECT date, avg(activity) AS mean FROM on_grid GROUP BY date),
hot AS (
  SELECT o.* FROM on_grid o JOIN means m USING (date)
  WHERE NOT isnan(o.activity) AND NOT isnan(m.mean) AND o.activity > m.mean
),
edges AS (
  SELECT a.date, a.cell_id AS src, b.cell_id AS dst
  FROM hot a JOIN hot b
    ON a.date = b.date AND abs(a.grid_row - b.grid_row) + abs(a.grid_col - b.grid_col) = 1
),
reach AS (
  SELECT date, cell_id AS src, cell_id AS dst FROM hot
  UNION
  SELECT r.date, r.src, e.dst FROM reach r JOIN edges e ON r.date = e.date AND r.dst = e.src
)
SELECT r.src AS cell_id, r.date,
       first(h.cell_id ORDER BY h.grid_row, h.grid_col, h.cell_id) AS region_cell_id,
       count(*) AS region_size
FROM reach r JOIN hot h ON h.date = r.date AND h.cell_id = r.dst
GROUP BY r.src, r.date""").replace("WITH ", "WITH RECURSIVE ", 1)

AREA_DAILY_ACTIVITY_SQL = _with(r"""
SELECT lower(regexp_replace(trim(g.area_name), '\s+', ' ', 'g')) AS area, d.date,
       sum(d.activity) AS activity, count(*) AS cells
FROM daily d JOIN cell_grid g USING (cell_id)
GROUP BY ALL""")

LAND_USE_HOUR_PROFILE_SQL = _with("""
SELECT g.land_use, h.hour, avg(h.activity) AS mean_activity, count(*) AS cell_hours
FROM hourly h JOIN cell_grid g USING (cell_id)
GROUP BY ALL""")

CELL_OUTAGES_SQL = """
WITH hours AS (
  SELECT DISTINCT cell_id, date_trunc('hour', hour_start) AS h
  FROM cell_load WHERE load_mb >= 0 AND isfinite(load_mb)
),
steps AS (SELECT *, lead(h) OVER (PARTITION BY cell_id ORDER BY h) AS back FROM hours)
SELECT cell_id, h + INTERVAL 1 HOUR AS outage_start, back AS outage_end,
       date_diff('hour', h, back) - 1 AS hours
FROM steps WHERE back > h + INTERVAL 1 HOUR"""

# A version is a landing's greatest tuple that no earlier landing reached.
CLEAN_RECORD_HISTORY_SQL = """
WITH filled AS (
  SELECT cell_id, slot_ms, country_code, landed_at,
         coalesce(sms_in, 0.0) AS sms_in, coalesce(sms_out, 0.0) AS sms_out,
         coalesce(call_in, 0.0) AS call_in, coalesce(call_out, 0.0) AS call_out,
         coalesce(internet, 0.0) AS internet
  FROM activity_records
  WHERE cell_id IS NOT NULL AND slot_ms IS NOT NULL AND country_code IS NOT NULL
),
placed AS (
  SELECT *, dense_rank() OVER (
           PARTITION BY cell_id, slot_ms, country_code
           ORDER BY sms_in, sms_out, call_in, call_out, internet) AS place
  FROM filled
),
landed AS (
  SELECT DISTINCT * FROM placed
  QUALIFY place = max(place) OVER (PARTITION BY cell_id, slot_ms, country_code, landed_at)
),
versions AS (
  SELECT * FROM landed
  QUALIFY place > coalesce(max(place) OVER (
            PARTITION BY cell_id, slot_ms, country_code ORDER BY landed_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT cell_id, slot_ms, country_code, sms_in, sms_out, call_in, call_out, internet,
       landed_at AS valid_from,
       lead(landed_at) OVER (
         PARTITION BY cell_id, slot_ms, country_code ORDER BY landed_at) AS valid_to
FROM versions"""

FEED_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT file_path, sum(n) AS n FROM (
    SELECT source_file AS file_path, 1 AS n FROM activity_records
    UNION ALL
    SELECT file_path, CASE WHEN line_no > 1 AND rtrim(line, chr(13)) <> '' THEN 1 ELSE 0 END
    FROM activity_lines)
  GROUP BY file_path
)
SELECT file_path, feed_id, announced_rows, CAST(coalesce(n, 0) AS BIGINT) AS landed_rows,
       CASE WHEN announced_rows IS NULL THEN 'unannounced' WHEN n IS NULL THEN 'missing'
            WHEN n < announced_rows THEN 'short' WHEN n > announced_rows THEN 'surplus'
            ELSE 'complete' END AS status
FROM feed_manifest FULL JOIN landed USING (file_path)"""

VISITOR_SHARE_BY_AREA_SQL = _with(r"""
, areas AS (
  SELECT cell_id, lower(trim(regexp_replace(area_name, '[\s\x{00A0}]+', ' ', 'g'))) AS area
  FROM cell_grid
),
sums AS (
  SELECT area, CAST(date_trunc('week', date) AS DATE) AS week_start, country_code, sum(total) AS s
  FROM timed JOIN areas USING (cell_id) WHERE NOT isnan(total) AND area <> '' GROUP BY ALL
)
SELECT area, week_start, sum(s) AS activity,
       coalesce(sum(s) FILTER (WHERE country_code NOT IN (39, 0)), 0.0) AS visitor_activity,
       coalesce(sum(s) FILTER (WHERE country_code NOT IN (39, 0)), 0.0)
         / nullif(sum(s), 0) AS visitor_share,
       first(country_code ORDER BY s DESC, country_code)
         FILTER (WHERE country_code NOT IN (39, 0)) AS top_country
FROM sums GROUP BY ALL""")
