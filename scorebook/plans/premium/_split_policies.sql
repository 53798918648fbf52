-- The cleaned policies with their side of the split.
SELECT *, CASE WHEN left(md5('42:' || id), 8) < '33333333' THEN 'validation' ELSE 'train' END AS split
FROM {iqr_filter}
