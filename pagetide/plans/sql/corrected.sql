-- The attribution rules, applied one after the other to the enclosing statement's table `uncorrected`.
WITH mail AS (
    SELECT * REPLACE (
        if(source LIKE '%mail_google_com%' OR medium LIKE '%web-email%' OR medium LIKE '%sf%'
            OR medium LIKE '%outlook%',
           'email', medium) AS medium)
    FROM uncorrected
), networks AS (
    SELECT * REPLACE (
        CASE WHEN source LIKE '%linkedin%' OR source LIKE '%lnkd_in%' THEN 'linkedin'
             WHEN source LIKE '%facebook%' THEN 'facebook'
             WHEN source LIKE '%dlvr_it%' OR source LIKE '%twitter%' OR source = 't.co' THEN 'twitter'
             ELSE source END AS source)
    FROM mail
), social AS (
    SELECT * REPLACE (
        if(source IN ('linkedin', 'facebook', 'twitter') OR source LIKE '%instagram%'
           OR medium LIKE '%twitter%' OR medium LIKE '%fbdvby%' OR page_referrer LIKE '%/t_co/%', 'social', medium)
               AS medium,
        if(page_referrer LIKE '%/t_co/%', 'twitter', source) AS source)
    FROM networks
)
SELECT * REPLACE (
    if(source LIKE '%instagram%', 'instagram', source) AS source,
    CASE WHEN medium = 'social' THEN 'Organic Social' WHEN medium = 'email' THEN 'Email'
         WHEN medium IS NOT NULL THEN channel END AS channel)
FROM social
