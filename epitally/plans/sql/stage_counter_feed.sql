-- The counter feed reduced to four text columns, every row kept.
SELECT report_time, area, healed, swabs FROM national_bulletins
