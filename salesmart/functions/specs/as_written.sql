-- Going through text gives the decimal that a double prints as, not its binary value.
CAST(CAST($1 AS VARCHAR) AS DECIMAL(24, 8))
