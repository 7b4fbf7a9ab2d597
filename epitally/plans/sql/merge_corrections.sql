SELECT * FROM final_reports
