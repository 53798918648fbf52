SELECT wicket_kind, dismissals, row_number() OVER (ORDER BY dismissals DESC, wicket_kind) AS place
FROM {dismissal_share}
