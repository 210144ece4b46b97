"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each constant is a complete query over the input tables registered as views
under their table names. Shared steps are written once as common table
expressions: the merged ranking, the dimension and the enriched rows.
"""

from __future__ import annotations


def merged_ranking_from(source: str) -> str:
    """The merged ranking of a relation of raw slice rows."""
    return f"""
  SELECT dt, movieCd, audiCnt, multiMovieYn, repNationCd,
         CAST(rnk AS BIGINT) AS rnum, CAST(rnk AS BIGINT) AS rank
  FROM (
    SELECT *,
           CASE WHEN audiCnt IS NOT NULL THEN (rank() OVER d + count(audiCnt) OVER d) // 2 END AS rnk
    FROM (
      SELECT DISTINCT dt, movieCd, audiCnt,
             coalesce(multiMovieYn, min(multiMovieYn) OVER m) AS multiMovieYn,
             coalesce(repNationCd, min(repNationCd) OVER m) AS repNationCd
      FROM {source}
      WINDOW m AS (PARTITION BY dt, movieCd)
    )
    WINDOW d AS (PARTITION BY dt ORDER BY audiCnt DESC NULLS LAST)
  )"""


def dimension_from(facts: str, prior: str | None) -> str:
    """Per movie and attribute, the candidate with the earliest day (dated first), then the smallest value."""
    prior_rows = (
        f"""
    SELECT movieCd, 'multiMovieYn' AS attr, multiMovieYn AS v, multiMovieYn_since AS d FROM {prior}
    UNION ALL SELECT movieCd, 'repNationCd', repNationCd, repNationCd_since FROM {prior}
    UNION ALL"""
        if prior
        else ""
    )
    return f"""
  SELECT k.movieCd,
         m.v AS multiMovieYn, m.d AS multiMovieYn_since,
         r.v AS repNationCd, r.d AS repNationCd_since
  FROM (SELECT DISTINCT movieCd FROM ({prior_rows}
    SELECT movieCd, 'multiMovieYn' AS attr, multiMovieYn AS v, dt AS d FROM {facts}
    UNION ALL SELECT movieCd, 'repNationCd', repNationCd, dt FROM {facts})) k
  LEFT JOIN (
    SELECT * FROM ({prior_rows}
      SELECT movieCd, 'multiMovieYn' AS attr, multiMovieYn AS v, dt AS d FROM {facts}
      UNION ALL SELECT movieCd, 'repNationCd', repNationCd, dt FROM {facts}) c
    WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieCd, attr ORDER BY d IS NULL, d, v) = 1
  ) m ON m.movieCd = k.movieCd AND m.attr = 'multiMovieYn'
  LEFT JOIN (
    SELECT * FROM ({prior_rows}
      SELECT movieCd, 'multiMovieYn' AS attr, multiMovieYn AS v, dt AS d FROM {facts}
      UNION ALL SELECT movieCd, 'repNationCd', repNationCd, dt FROM {facts}) c
    WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieCd, attr ORDER BY d IS NULL, d, v) = 1
  ) r ON r.movieCd = k.movieCd AND r.attr = 'repNationCd'"""


ENRICHED_AS_OF = """
  SELECT f.dt, f.movieCd, f.audiCnt,
         coalesce(f.multiMovieYn, CASE WHEN d.multiMovieYn_since <= f.dt THEN d.multiMovieYn END) AS multiMovieYn,
         coalesce(f.repNationCd, CASE WHEN d.repNationCd_since <= f.dt THEN d.repNationCd END) AS repNationCd,
         f.rnum, f.rank
  FROM merged f LEFT JOIN dimension d ON d.movieCd = f.movieCd"""

MERGED = merged_ranking_from("boxoffice_slices")
WITH_MERGED = f"WITH merged AS ({MERGED})\n"
WITH_DIMENSION = f"WITH merged AS ({MERGED}),\ndimension AS ({dimension_from('merged', 'movie_meta')})\n"
WITH_ENRICHED = WITH_DIMENSION.rstrip("\n") + f",\nenriched AS ({ENRICHED_AS_OF})\n"

MERGED_RANKING = WITH_MERGED + "SELECT * FROM merged"

MOVIE_DIMENSION = WITH_DIMENSION + "SELECT * FROM dimension"

ENRICHED_DAYS = WITH_ENRICHED + "SELECT * FROM enriched"

_LATEST_LANDINGS = """(
        SELECT * FROM boxoffice_slices
        QUALIFY landed_at = max(landed_at) OVER (PARTITION BY dt, multiMovieYn, repNationCd)
      )"""

CORRECTED_DAYS = f"""
WITH merged AS ({merged_ranking_from(_LATEST_LANDINGS)}),
dimension AS ({dimension_from('merged', 'movie_meta')}),
enriched AS ({ENRICHED_AS_OF})
SELECT * FROM enriched"""

_FIRST_LANDINGS = _LATEST_LANDINGS.replace("max(", "min(")

CHANGE_FEED = f"""
WITH first_days AS (
  WITH merged AS ({merged_ranking_from(_FIRST_LANDINGS)}),
  dimension AS ({dimension_from('merged', 'movie_meta')})
  {ENRICHED_AS_OF}
), corrected_days AS ({CORRECTED_DAYS})
SELECT 'withdrawn' AS change, * FROM (SELECT * FROM first_days EXCEPT ALL SELECT * FROM corrected_days)
UNION ALL SELECT 'added', * FROM (SELECT * FROM corrected_days EXCEPT ALL SELECT * FROM first_days)"""

MARKET_SHARE = WITH_ENRICHED.rstrip("\n") + """,
counted AS (
  SELECT * FROM enriched
  QUALIFY row_number() OVER (PARTITION BY dt, movieCd ORDER BY audiCnt DESC NULLS LAST, multiMovieYn NULLS LAST, repNationCd NULLS LAST) = 1
), long AS (
  SELECT dt[:6] AS month, movieCd, audiCnt, 'multiMovieYn' AS attribute, multiMovieYn AS value FROM counted
  UNION ALL SELECT dt[:6], movieCd, audiCnt, 'repNationCd', repNationCd FROM counted
)
SELECT month, attribute, value, count(DISTINCT movieCd) AS movies, CAST(sum(audiCnt) AS BIGINT) AS audience,
       sum(audiCnt) / nullif(sum(sum(audiCnt)) OVER (PARTITION BY month, attribute), 0) AS share
FROM long GROUP BY month, attribute, value"""

DIMENSION_AS_OF_JUNE_END = (
    "WITH all_merged AS (" + MERGED + "),\n"
    "merged AS (SELECT * FROM all_merged WHERE dt <= '20240630'),\n"
    f"dimension AS ({dimension_from('merged', 'movie_meta')})\nSELECT * FROM dimension"
)

REBUILT_DIMENSION = WITH_MERGED.rstrip("\n") + f",\ndimension AS ({dimension_from('merged', None)})\nSELECT * FROM dimension"

SECOND_DIMENSION = WITH_ENRICHED.rstrip("\n") + f",\nsecond AS ({dimension_from('enriched', None)})\nSELECT * FROM second"

ENRICHED_WITH_LATEST = WITH_DIMENSION + """
SELECT f.dt, f.movieCd, f.audiCnt,
       coalesce(f.multiMovieYn, d.multiMovieYn) AS multiMovieYn,
       coalesce(f.repNationCd, d.repNationCd) AS repNationCd,
       f.rnum, f.rank
FROM merged f LEFT JOIN dimension d ON d.movieCd = f.movieCd"""

FILL_COVERAGE = WITH_DIMENSION + """
SELECT f.dt,
       count(*) AS merged_rows,
       count(*) FILTER (WHERE f.multiMovieYn IS NULL) AS merged_null_multi,
       count(*) FILTER (WHERE f.repNationCd IS NULL) AS merged_null_nation,
       count(*) FILTER (WHERE coalesce(f.multiMovieYn, CASE WHEN d.multiMovieYn_since <= f.dt THEN d.multiMovieYn END) IS NULL) AS enriched_null_multi,
       count(*) FILTER (WHERE coalesce(f.repNationCd, CASE WHEN d.repNationCd_since <= f.dt THEN d.repNationCd END) IS NULL) AS enriched_null_nation
FROM merged f LEFT JOIN dimension d ON d.movieCd = f.movieCd
GROUP BY f.dt"""

ATTRIBUTE_CONFLICTS = WITH_DIMENSION.rstrip("\n") + """,
facts AS (
  SELECT movieCd, 'multiMovieYn' AS attribute, multiMovieYn AS fact_value, dt FROM merged WHERE multiMovieYn IS NOT NULL
  UNION ALL SELECT movieCd, 'repNationCd', repNationCd, dt FROM merged WHERE repNationCd IS NOT NULL
), settled AS (
  SELECT movieCd, 'multiMovieYn' AS attribute, multiMovieYn AS dimension_value FROM dimension WHERE multiMovieYn IS NOT NULL
  UNION ALL SELECT movieCd, 'repNationCd', repNationCd FROM dimension WHERE repNationCd IS NOT NULL
)
SELECT f.movieCd, f.attribute, f.fact_value, s.dimension_value,
       min(f.dt) AS first_dt, max(f.dt) AS last_dt, count(DISTINCT f.dt) AS days
FROM facts f JOIN settled s ON s.movieCd = f.movieCd AND s.attribute = f.attribute
WHERE f.fact_value <> s.dimension_value
GROUP BY ALL"""

SLICE_RANKINGS = WITH_ENRICHED.rstrip("\n") + """,
members AS (
  SELECT dt, 'multiMovieYn=Y' AS slice, movieCd, audiCnt, multiMovieYn, repNationCd FROM enriched WHERE multiMovieYn = 'Y'
  UNION ALL SELECT dt, 'multiMovieYn=N', movieCd, audiCnt, multiMovieYn, repNationCd FROM enriched WHERE multiMovieYn = 'N'
  UNION ALL SELECT dt, 'repNationCd=K', movieCd, audiCnt, multiMovieYn, repNationCd FROM enriched WHERE repNationCd = 'K'
  UNION ALL SELECT dt, 'repNationCd=F', movieCd, audiCnt, multiMovieYn, repNationCd FROM enriched WHERE repNationCd = 'F'
)
SELECT *, CAST(CASE WHEN audiCnt IS NOT NULL THEN (rank() OVER w + count(audiCnt) OVER w) // 2 END AS BIGINT) AS rank
FROM members
WINDOW w AS (PARTITION BY dt, slice ORDER BY audiCnt DESC NULLS LAST)"""

DAILY_TOP_TEN = WITH_MERGED + "SELECT * FROM merged WHERE rank <= 10"

RANK_METHODS = WITH_MERGED + """
SELECT dt, movieCd, audiCnt, multiMovieYn, repNationCd,
       CAST(CASE WHEN audiCnt IS NOT NULL THEN (rank() OVER w + count(audiCnt) OVER w) // 2 END AS BIGINT) AS rank_average,
       CAST(CASE WHEN audiCnt IS NOT NULL THEN rank() OVER w END AS BIGINT) AS rank_min,
       CAST(CASE WHEN audiCnt IS NOT NULL THEN dense_rank() OVER w END AS BIGINT) AS rank_dense
FROM merged
WINDOW w AS (PARTITION BY dt ORDER BY audiCnt DESC NULLS LAST)"""

MOVIE_RUNS = WITH_MERGED + """
SELECT movieCd, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days_ranked,
       min(rank) AS best_rank, max(audiCnt) AS peak_audience
FROM merged GROUP BY movieCd"""

RANK_CHANGES = WITH_MERGED.rstrip("\n") + """,
best AS (SELECT dt, movieCd, min(rank) AS best_rank FROM merged GROUP BY dt, movieCd)
SELECT b.dt, b.movieCd, b.best_rank, p.best_rank AS prev_best_rank,
       p.best_rank - b.best_rank AS rank_change, p.movieCd IS NULL AS is_new
FROM best b
LEFT JOIN best p ON p.movieCd = b.movieCd
 AND p.dt = strftime(strptime(b.dt, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')"""

DEDUPE_AUDIT = WITH_MERGED.rstrip("\n") + """,
raw AS (SELECT dt, count(*) AS raw_rows FROM boxoffice_slices GROUP BY dt),
per_movie AS (SELECT dt, movieCd, count(*) AS n FROM merged GROUP BY dt, movieCd)
SELECT r.dt, r.raw_rows,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS merged_rows,
       count(p.movieCd) AS movies,
       count(*) FILTER (WHERE p.n > 1) AS split_movies
FROM raw r LEFT JOIN per_movie p ON p.dt = r.dt
GROUP BY r.dt, r.raw_rows"""

LANDING_DELAYS = """
SELECT dt,
       CASE WHEN multiMovieYn IS NULL AND repNationCd IS NULL THEN 'all'
            WHEN repNationCd IS NULL THEN 'multiMovieYn=' || multiMovieYn
            WHEN multiMovieYn IS NULL THEN 'repNationCd=' || repNationCd
            ELSE 'multiMovieYn=' || multiMovieYn || '&repNationCd=' || repNationCd END AS slice,
       landed_at,
       count(*) AS rows,
       CAST(floor((epoch_us(landed_at) - epoch_us(strptime(dt, '%Y%m%d')) - 86400000000 - 36600000000) / 1000000) AS BIGINT) AS delay_seconds
FROM boxoffice_slices
GROUP BY ALL"""

_LEDGER_DUE = """
WITH up AS (SELECT dt, max(written_at) AS {up} FROM day_ledger WHERE dataset = '{a}' GROUP BY dt),
down AS (SELECT dt, max(written_at) AS {down} FROM day_ledger WHERE dataset = '{b}' GROUP BY dt)
SELECT up.dt, {up}, {down} FROM up LEFT JOIN down ON down.dt = up.dt
WHERE {down} IS NULL OR {down} < {up}"""

READY_DAYS = _LEDGER_DUE.format(up="merged_at", down="enriched_at", a="merged", b="enriched")
STALE_DAYS = _LEDGER_DUE.format(up="raw_at", down="merged_at", a="raw", b="merged")

READY_ROWS = (
    WITH_MERGED.rstrip("\n")
    + ",\nready AS ("
    + READY_DAYS.replace("WITH ", "WITH ", 1).strip()
    + ")\nSELECT * FROM merged WHERE dt IN (SELECT dt FROM ready)"
)

_ATTEMPTS = """
attempts AS (
  SELECT *,
         CASE WHEN cardinality(params) = 0 THEN 'all'
              ELSE array_to_string(list_sort([k || '=' || params[k] FOR k IN map_keys(params)]), '&') END AS slice,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.result.rows') = 'ARRAY' ELSE false END, false) AS valid
  FROM boxoffice_responses
), chosen AS (
  SELECT * FROM attempts WHERE valid
  QUALIFY row_number() OVER (PARTITION BY dt, slice, page ORDER BY requested_at DESC, fetch_id DESC) = 1
)"""

_RAW_ROWS = """
raw AS (
  SELECT fetch_id, dt,
         json_extract_string(r, '$.movieCd') AS movieCd,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.audiCnt'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(r, '$.audiCnt') AS BIGINT) END AS audiCnt,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.rnum'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(r, '$.rnum') AS BIGINT) END AS rnum,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.rank'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(r, '$.rank') AS BIGINT) END AS rank,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.rankInten'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(r, '$.rankInten') AS BIGINT) END AS rankInten,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.salesShare'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(r, '$.salesShare') AS DOUBLE) END AS salesShare,
         params['multiMovieYn'] AS multiMovieYn,
         params['repNationCd'] AS repNationCd
  FROM (SELECT fetch_id, dt, params, unnest(from_json(json_extract(body, '$.result.rows'), '["JSON"]')) AS r FROM chosen)
)"""

RAW_ROWS = "WITH" + _ATTEMPTS + "," + _RAW_ROWS + "\nSELECT * FROM raw"

FULL_BACKFILL = (
    "WITH" + _ATTEMPTS + "," + _RAW_ROWS + ",\n"
    + f"merged AS ({merged_ranking_from('raw')}),\n"
    + f"dimension AS ({dimension_from('merged', 'movie_meta')}),\n"
    + f"enriched AS ({ENRICHED_AS_OF})\nSELECT * FROM enriched"
)

FETCH_ATTEMPT_SUMMARY = "WITH" + _ATTEMPTS + """,
per_request AS (
  SELECT a.dt, a.slice, a.page, count(*) AS attempts,
         count(*) FILTER (WHERE NOT a.valid) AS invalid_attempts,
         any_value(CASE WHEN c.fetch_id IS NOT NULL THEN json_array_length(json_extract(c.body, '$.result.rows')) END) AS records
  FROM attempts a
  LEFT JOIN chosen c ON c.dt = a.dt AND c.slice = a.slice AND c.page = a.page
  GROUP BY a.dt, a.slice, a.page
)
SELECT dt, slice, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(invalid_attempts) AS BIGINT) AS invalid_attempts,
       count(*) FILTER (WHERE records IS NULL) AS unanswered,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records
FROM per_request GROUP BY dt, slice"""

REFETCH_LIST = "WITH" + _ATTEMPTS + """
SELECT dt, slice, page, count(*) AS attempts,
       max(struct_pack(r := requested_at, f := fetch_id, s := status)).s AS last_status,
       max(requested_at) AS last_requested_at
FROM attempts
GROUP BY dt, slice, page
HAVING NOT bool_or(valid)"""

TIME_KEYS = """
SELECT fetch_id,
       strftime(timezone('UTC', requested_at), '%Y-%m-%d') AS ds,
       strftime(timezone('UTC', requested_at), '%Y%m%d') AS ds_nodash,
       strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS ts,
       strftime(timezone('UTC', requested_at), '%Y%m%dT%H%M%S') AS ts_nodash,
       strftime(timezone('UTC', requested_at), '%Y%m%dT%H%M%S') || '+0000' AS ts_nodash_with_tz
FROM boxoffice_responses"""

LOCAL_HOUR_KEYS = """
SELECT fetch_id,
       timezone('Asia/Seoul', requested_at) AS local_time,
       strftime(timezone('Asia/Seoul', requested_at), '%Y%m%d%H') AS hour_key,
       strftime(timezone('Asia/Seoul', requested_at), '%Y') AS year,
       strftime(timezone('Asia/Seoul', requested_at), '%m') AS month,
       strftime(timezone('Asia/Seoul', requested_at), '%d') AS day,
       strftime(timezone('Asia/Seoul', requested_at), '%H') AS hour
FROM boxoffice_responses"""

LANDED_HOURS = """
SELECT fetch_id, dt, requested_at,
       strftime(timezone('Asia/Seoul', requested_at), '%Y') AS year,
       strftime(timezone('Asia/Seoul', requested_at), '%m') AS month,
       strftime(timezone('Asia/Seoul', requested_at), '%d') AS day,
       strftime(timezone('Asia/Seoul', requested_at), '%H') AS hour,
       strftime(timezone('Asia/Seoul', requested_at), '%Y%m%d%H') AS hour_key
FROM boxoffice_responses"""

INTERVAL_BOUNDS = """
WITH t AS (
  SELECT fetch_id, epoch_us(requested_at) AS us FROM boxoffice_responses
), p AS (
  SELECT fetch_id,
         us - (((us % 3600000000) + 3600000000) % 3600000000) AS h,
         us - ((((us - 36600000000) % 86400000000) + 86400000000) % 86400000000) AS d
  FROM t
)
SELECT fetch_id,
       timezone('UTC', make_timestamp(h)) AS hour_start,
       timezone('UTC', make_timestamp(h + 3600000000)) AS hour_end,
       timezone('UTC', make_timestamp(d)) AS day_start,
       timezone('UTC', make_timestamp(d + 86400000000)) AS day_end,
       strftime(make_timestamp(d), '%Y-%m-%d') AS logical_ds
FROM p"""

NEIGHBOUR_KEYS = """
WITH p AS (
  SELECT fetch_id, date_trunc('hour', timezone('UTC', requested_at)) AS h FROM boxoffice_responses
)
SELECT fetch_id,
       strftime(h - INTERVAL 1 HOUR, '%Y-%m-%d') AS prev_ds,
       strftime(h - INTERVAL 1 HOUR, '%Y%m%d') AS prev_ds_nodash,
       strftime(h + INTERVAL 1 HOUR, '%Y-%m-%d') AS next_ds,
       strftime(h + INTERVAL 1 HOUR, '%Y%m%d') AS next_ds_nodash,
       strftime(h - INTERVAL 1 DAY, '%Y-%m-%d') AS yesterday_ds,
       strftime(h - INTERVAL 1 DAY, '%Y%m%d') AS yesterday_ds_nodash,
       strftime(h + INTERVAL 1 DAY, '%Y-%m-%d') AS tomorrow_ds,
       strftime(h + INTERVAL 1 DAY, '%Y%m%d') AS tomorrow_ds_nodash
FROM p"""

_HOURLY_LINES = r"""
WITH clean AS (
  SELECT file_path, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM hourly_csv_lines
), heads AS (
  SELECT file_path, text AS header,
         list_transform(regexp_extract_all(',' || text, ',((?:"[^"]*"|"[^"]*$|[^,"])*)', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '(?s)".*"') AND length(f) >= 2 THEN substr(f, 2, length(f) - 2) ELSE f END) AS header_fields
  FROM clean WHERE line_no = 1
), classified AS (
  SELECT c.file_path, c.line_no, c.text, h.header, h.header_fields,
         regexp_extract_all(',' || c.text, ',((?:"[^"]*"|"[^"]*$|[^,"])*)', 1) AS fields,
         CASE WHEN length(c.text) = 0 THEN 'empty'
              WHEN c.text = h.header THEN 'header'
              WHEN h.header IS NULL OR len(regexp_extract_all(',' || c.text, ',((?:"[^"]*"|"[^"]*$|[^,"])*)', 1)) <> len(h.header_fields) THEN 'width'
         END AS reason
  FROM clean c LEFT JOIN heads h ON h.file_path = c.file_path
  WHERE c.line_no <> 1
)"""

HOURLY_LINE_REJECTS = _HOURLY_LINES + "\nSELECT file_path, line_no, reason FROM classified WHERE reason IS NOT NULL"

HOURLY_ROWS = _HOURLY_LINES + r""",
picked AS (
  SELECT file_path, line_no,
         regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1)
           || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2)
           || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3)
           || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) AS hour_key,
         CASE WHEN list_contains(header_fields, 'id') THEN fields[list_position(header_fields, 'id')] END AS id_t,
         CASE WHEN list_contains(header_fields, 'name') THEN fields[list_position(header_fields, 'name')] END AS name_t,
         CASE WHEN list_contains(header_fields, 'value') THEN fields[list_position(header_fields, 'value')] END AS value_t
  FROM classified WHERE reason IS NULL
), unquoted AS (
  SELECT file_path, line_no, hour_key,
         CASE WHEN regexp_full_match(id_t, '(?s)".*"') AND length(id_t) >= 2 THEN substr(id_t, 2, length(id_t) - 2) ELSE id_t END AS id_t,
         CASE WHEN regexp_full_match(name_t, '(?s)".*"') AND length(name_t) >= 2 THEN substr(name_t, 2, length(name_t) - 2) ELSE name_t END AS name,
         CASE WHEN regexp_full_match(value_t, '(?s)".*"') AND length(value_t) >= 2 THEN substr(value_t, 2, length(value_t) - 2) ELSE value_t END AS value_t
  FROM picked
)
SELECT file_path, line_no, hour_key,
       CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
       name,
       CASE WHEN regexp_full_match(value_t, '[+-]?[0-9]+') THEN TRY_CAST(value_t AS BIGINT) END AS value
FROM unquoted"""

HOURLY_TOTALS = f"""
WITH accepted AS ({HOURLY_ROWS}),
rejects AS ({HOURLY_LINE_REJECTS}),
files AS (
  SELECT DISTINCT file_path, regexp_replace(regexp_extract(file_path, '\\d{{4}}/\\d\\d/\\d\\d/\\d\\d/'), '/', '', 'g') AS hour_key
  FROM hourly_csv_lines
)
SELECT hour_key,
       (SELECT count(*) FROM accepted a WHERE a.hour_key = f.hour_key) AS rows,
       (SELECT count(*) FROM rejects r JOIN files USING (file_path) WHERE files.hour_key = f.hour_key) AS rejected,
       (SELECT count(DISTINCT id) FROM accepted a WHERE a.hour_key = f.hour_key) AS ids,
       (SELECT count(value) FROM accepted a WHERE a.hour_key = f.hour_key) AS filled,
       (SELECT CAST(sum(value) AS BIGINT) FROM accepted a WHERE a.hour_key = f.hour_key) AS total
FROM (SELECT DISTINCT hour_key FROM files) f"""

CURRENT_RECORDS = f"""
SELECT id, name, value, hour_key, file_path, line_no,
       (min(hour_key) OVER i) AS first_hour,
       (SELECT count(DISTINCT hour_key) FROM ({HOURLY_ROWS}) o WHERE o.id = r.id) AS hours
FROM ({HOURLY_ROWS}) r WHERE id IS NOT NULL
WINDOW i AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hour_key DESC, file_path DESC, line_no DESC) = 1"""

SLICES_OF_MARCH = "SELECT * FROM boxoffice_slices WHERE dt BETWEEN '20240301' AND '20240331'"

ALL_SLICES = "SELECT * FROM boxoffice_slices"
