SELECT * FROM priced_postings
