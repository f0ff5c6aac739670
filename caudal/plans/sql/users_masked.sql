SELECT user_id,
       CASE WHEN full_name IS NOT NULL THEN '***MASKED***' END AS full_name,
       CASE WHEN document_id IS NOT NULL THEN '***MASKED***' END AS document_id,
       CASE WHEN email LIKE '%@%' THEN '***@' || split_part(email, '@', 2)
            WHEN email IS NOT NULL THEN '***MASKED_EMAIL***' END AS email,
       '******' || if(length(phone) < 4, '', phone[-4:]) AS phone,
       country, segment, registration_date
FROM current_users
