SELECT user_id,
       (country IN ('PE', 'CO', 'MX', 'CL', 'AR', 'EC', 'BR')) IS NOT TRUE AS bad_country,
       (segment IN ('premium', 'estandar', 'nuevo')) IS NOT TRUE AS bad_segment,
       (email LIKE '_%@_%' AND email NOT LIKE '%@%@%') IS NOT TRUE AS bad_email,
       (phone LIKE '+%' AND length(phone) BETWEEN 9 AND 16) IS NOT TRUE AS bad_phone,
       document_id IS NULL AS bad_document
FROM current_users
WHERE bad_country OR bad_segment OR bad_email OR bad_phone OR bad_document
