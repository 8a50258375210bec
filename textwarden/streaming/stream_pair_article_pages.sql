SELECT listed.fetch_id AS listing_fetch_id, item_position::INT AS item_position, listed.url,
       page.fetch_id AS page_fetch_id
FROM (SELECT *, item ->> 'url' AS url FROM api_articles) listed
LEFT JOIN article_pages page
  ON page.status = 200 AND page.crawl_id = listed.crawl_id AND page.url = listed.url
 AND epoch_us(page.fetched_at) - epoch_us(listed.fetched_at) BETWEEN 0 AND 600000000
WHERE listed.url <> ''
