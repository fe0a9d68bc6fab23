-- Every raw line with its values cleaned, repeats included.
-- uses: present_values, standard_labels, readable_dates, readable_numbers
WITH typed AS (
    SELECT * EXCLUDE (uploaded_at, source_label) REPLACE (
        (SELECT day_first FROM readable_dates WHERE raw_value = order_date) AS order_date,
        (SELECT day_first FROM readable_dates WHERE raw_value = ship_date) AS ship_date,
        (SELECT clean_value FROM standard_labels WHERE raw_value = ship_mode) AS ship_mode,
        (SELECT clean_value FROM standard_labels WHERE raw_value = segment) AS segment,
        (SELECT clean_value FROM standard_labels WHERE raw_value = region) AS region,
        (SELECT clean_value FROM standard_labels WHERE raw_value = category) AS category,
        (SELECT clean_value FROM standard_labels WHERE raw_value = sub_category) AS sub_category,
        (SELECT amount FROM readable_numbers WHERE raw_value = sales) AS sales,
        (SELECT whole FROM readable_numbers WHERE raw_value = quantity) AS quantity,
        (SELECT amount FROM readable_numbers WHERE raw_value = discount) AS discount,
        (SELECT amount FROM readable_numbers WHERE raw_value = profit) AS profit
    )
    FROM present_values
)
SELECT *,
       (ship_date - order_date)::INTEGER AS days_to_ship,
       year(order_date)::INTEGER AS order_year,
       month(order_date)::INTEGER AS order_month,
       monthname(order_date) AS order_month_name,
       quarter(order_date)::INTEGER AS order_quarter,
       CASE WHEN sales = 0 THEN 0 ELSE round_even(profit / sales * 100 * 100, 0) / 100 END AS profit_margin
FROM typed
