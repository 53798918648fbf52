SELECT id, split, count(*) AS n_rows
FROM {_split_policies}
GROUP BY id, split
