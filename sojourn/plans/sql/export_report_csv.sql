-- The pattern lists the characters of Windows-1251.
-- with: report_as_published
SELECT * FROM report_as_published
WHERE regexp_full_match(concat(issue_key, person_name, status, minstr_stat, work_stat),
    '[\x00-\x7f\xa0\xad¤¦§©«¬®°±µ¶·»Ё-ЌЎ-яё-ќўџҐґ–—‘’‚“”„†‡•…‰‹›€№™]*')
