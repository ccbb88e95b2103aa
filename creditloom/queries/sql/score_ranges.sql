SELECT
    range AS range_no,
    concat(100 * range, '-', 100 * range + 100) AS score_range,
    [
        'Very Poor', 'Poor', 'Below Average', 'Fair', 'Average',
        'Above Average', 'Good', 'Very Good', 'Excellent', 'Outstanding'
    ][range + 1] AS classification
FROM range(10)
