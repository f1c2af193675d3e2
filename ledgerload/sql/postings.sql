-- Typed postings, each with a number that tells repeats apart.
SELECT row_number() OVER () AS row_no, * FROM typed_ft_posting_f
