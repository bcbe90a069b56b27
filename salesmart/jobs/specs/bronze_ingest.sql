SELECT * FROM ${over_csv_files(bronze_columns)}
