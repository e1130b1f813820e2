SELECT * FROM billing_run
