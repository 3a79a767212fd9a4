-- Labels, login count and physician flag per provider.
SELECT code, '[' || code || ']' || fname AS name_label,
       '[' || provider_type_code || ']' || provider_type_name AS type_label,
       CAST(coalesce(len(logins), 0) AS INTEGER) AS logins,
       CAST(CASE WHEN starts_with(provider_type_code, '01') THEN 1 ELSE 0 END AS INTEGER) AS physician_type
FROM providers
