-- One row per distinct document text: smallest id and number of copies.
SELECT min(doc_id) AS doc_id, doc, count(*) AS copies FROM user_docs GROUP BY doc
