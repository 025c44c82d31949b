SELECT * FROM published_links
