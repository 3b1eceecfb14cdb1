SELECT asn FROM autonomous_systems WHERE name IS NULL
