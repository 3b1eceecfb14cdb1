SELECT asn, name, droplist, false AS is_new, name IS NULL AS needs_lookup FROM autonomous_systems
UNION
SELECT asn, NULL, NULL, true, true FROM log_entries ANTI JOIN autonomous_systems USING (asn)
