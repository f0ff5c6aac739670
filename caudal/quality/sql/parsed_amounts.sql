WITH spellings AS (
    SELECT amount AS raw_amount, regexp_replace(amount, '[^0-9,.-]', '', 'g') AS kept, count(*) AS row_count
    FROM raw_transactions
    GROUP BY amount
), numbers AS (
    SELECT *, CASE WHEN kept SIMILAR TO '[0-9]+,[0-9][0-9]?' THEN translate(kept, ',', '.')
                   WHEN kept SIMILAR TO '[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)?' THEN translate(kept, ',', '')
                   WHEN kept SIMILAR TO '-?[0-9]*[.]?[0-9]*' AND kept SIMILAR TO '.*[0-9].*' THEN kept END AS number
    FROM spellings
), rounded AS (
    SELECT *, try_cast(number AS DECIMAL(38, 2)) AS money FROM numbers
)
SELECT raw_amount, try_cast(money AS DECIMAL(18, 2)) AS amount, row_count FROM rounded
