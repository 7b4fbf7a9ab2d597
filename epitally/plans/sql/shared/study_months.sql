SELECT n AS month_no, (DATE '2019-01-01' + to_months(n::INT))::DATE AS month_start
FROM range(60) t(n)
