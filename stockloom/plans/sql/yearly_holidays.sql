SELECT unnest(['01-26', '08-15', '10-02', '10-24', '11-01', '12-25']) AS month_day
