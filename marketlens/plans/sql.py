"""Shared fragments of the SQL statements kept beside each job.

The job modules hold, as top-level constants, plain SQL that states what a
job returns over the landed tables; the tests run it on DuckDB and compare.
"""

# Clean bars: the latest load of each (symbol, date).
CLEAN_BARS_CTE = """
clean AS (
  SELECT symbol, date, open, high, low, close, volume, dividend_amount, split_coefficient, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) AS rn_
        FROM daily_bars)
  WHERE rn_ = 1
)"""

# Index-page members: each page's first <table>, the column whose header
# cell reads 'Symbol', each data row's cell text with tags removed, the
# common entities decoded, white space trimmed, upper-cased; empty cells
# give no row.
UNIVERSE_CTE = r"""
pages_ AS (
  SELECT page_id, fetched_at, regexp_extract(html, '(?is)<table\b.*?</table>') AS tbl FROM index_pages),
rows_ AS (
  SELECT page_id, fetched_at, unnest(trs) AS tr, generate_subscripts(trs, 1) AS i
  FROM (SELECT page_id, fetched_at, regexp_extract_all(tbl, '(?is)<tr\b.*?</tr>') AS trs FROM pages_)),
cells_ AS (
  SELECT page_id, fetched_at, i, regexp_matches(tr, '(?i)<th\b') AS is_head,
         list_transform(regexp_extract_all(tr, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: regexp_replace(
                  replace(replace(replace(replace(replace(replace(
                    regexp_replace(c, '<[^>]*>', '', 'g'),
                    '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', chr(39)), '&amp;', '&'),
                  '^\s+|\s+$', '', 'g')) AS cells
  FROM rows_),
head_ AS (SELECT page_id, min(i) AS hi FROM cells_ WHERE is_head GROUP BY page_id),
col_ AS (
  SELECT c.page_id, list_position(c.cells, 'Symbol') AS pos
  FROM cells_ c JOIN head_ h ON h.page_id = c.page_id AND c.i = h.hi),
universe AS (
  SELECT DISTINCT c.page_id, c.fetched_at, upper(c.cells[k.pos]) AS symbol
  FROM cells_ c JOIN head_ h ON h.page_id = c.page_id JOIN col_ k ON k.page_id = c.page_id
  WHERE c.i > h.hi AND k.pos > 0 AND coalesce(c.cells[k.pos], '') <> '')"""

# The newest page, and the page a screen as of a day uses: the newest
# fetched before the end of that day (UTC), else the earliest page.
NEWEST_PAGE_CTE = """
newest_page AS (SELECT page_id FROM index_pages ORDER BY fetched_at DESC, page_id DESC LIMIT 1)"""


def screen_page_cte(as_of: str) -> str:
    end = f"TIMESTAMPTZ '{as_of} 00:00:00+00' + INTERVAL 1 DAY"
    return f"""
screen_page AS (
  SELECT page_id FROM index_pages
  ORDER BY (fetched_at < {end}) DESC,
           CASE WHEN fetched_at < {end} THEN epoch_us(fetched_at) ELSE -epoch_us(fetched_at) END DESC,
           page_id DESC
  LIMIT 1)"""
