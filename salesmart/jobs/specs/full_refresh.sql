SELECT * FROM ${over_csv_files(lake_totals)}
