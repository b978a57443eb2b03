SELECT coordinator_id, birth_date FROM coordinator WHERE birth_date > DATE '2027-01-01'
