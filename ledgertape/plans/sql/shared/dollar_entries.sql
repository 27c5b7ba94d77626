-- The us-gaap entries in dollars.
SELECT * FROM (${document_entries}) WHERE taxonomy = 'us-gaap' AND unit = 'USD'
