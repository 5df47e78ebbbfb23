-- The faults and typed values of every delivery. Faulty ones are quarantined in the store.
-- uses: typed_documents
SELECT delivery_id, len(faults) = 0 AS sound, faults, dt_posted, termination_date, income, expenses
FROM typed_documents
