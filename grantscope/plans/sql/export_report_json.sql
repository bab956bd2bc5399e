-- uses: summary_report
SELECT * FROM summary_report
