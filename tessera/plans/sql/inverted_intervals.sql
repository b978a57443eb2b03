SELECT conference_id, start_date, end_date FROM conference WHERE end_date < start_date
