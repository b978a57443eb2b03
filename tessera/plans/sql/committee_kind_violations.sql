SELECT organizer_id, committee_id, committee_kind FROM organizer
WHERE committee_kind IS NOT NULL AND committee_kind NOT IN ('sc', 'lo')
