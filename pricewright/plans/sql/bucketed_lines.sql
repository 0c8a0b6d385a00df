-- uses: kept_lines, country_buckets
SELECT kept_lines.*, country_top, line_rank
FROM kept_lines JOIN country_buckets USING (country)
