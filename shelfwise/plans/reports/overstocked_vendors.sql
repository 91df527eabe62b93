-- Vendors by the retail value of what is left of their products at the end of
-- the year, with the months of sales that this stock would last.
WITH sold AS (
    SELECT Brand, SUM(SalesDollars) / 12 AS monthly_sales FROM store_sales GROUP BY Brand
), held AS (
    SELECT Brand, SUM(onHand * Price) AS stock_value FROM end_inventory GROUP BY Brand
), listed AS (
    SELECT VendorNumber, MAX(VendorName) AS VendorName, Brand FROM vendor_sales_summary GROUP BY VendorNumber, Brand
)
SELECT VendorNumber, MAX(VendorName) AS VendorName, COUNT(*) AS brands, SUM(stock_value) AS stock_value, SUM(monthly_sales) AS monthly_sales,
       try_divide(SUM(stock_value), SUM(monthly_sales)) AS months_of_stock
FROM listed JOIN held USING (Brand) LEFT JOIN sold USING (Brand)
GROUP BY VendorNumber
