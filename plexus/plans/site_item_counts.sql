-- Collections, pages and items per Q&A site next to the collector's own counts, with a total row.
WITH r AS (
  SELECT site, items_count,
         coalesce(len(pages), 0) AS n_pages,
         coalesce(list_sum(list_transform(pages, lambda p: coalesce(len(p.items), 0))), 0) AS n_items
  FROM site_pages
)
SELECT site,
       CAST(count(*) AS BIGINT) AS collections,
       CAST(sum(n_pages) AS BIGINT) AS pages,
       CAST(sum(n_items) AS BIGINT) AS items,
       CAST(sum(items_count) AS BIGINT) AS claimed,
       CAST(count(*) FILTER (WHERE items_count IS NOT NULL AND items_count <> n_items) AS BIGINT) AS mismatched
FROM r
GROUP BY ROLLUP (site)
