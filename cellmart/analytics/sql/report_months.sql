-- The first days of the reported months, as one list.
SELECT [make_date(2024, month, 1) FOR month IN range(1, 7)]
