-- uses: labelled_links
SELECT * FROM labelled_links WHERE hub = 'Orvane City'
