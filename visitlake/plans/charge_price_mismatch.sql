-- Drug lines whose billed amount differs from qty times the catalogue price.
SELECT c.vn, c.vstdate, c.icode, c.qty, c.sum_price,
       CAST(c.qty * d.unitprice AS DECIMAL(38,3)) AS expected,
       CAST(c.sum_price - c.qty * d.unitprice AS DECIMAL(38,3)) AS difference
FROM charges c JOIN drugs d ON c.icode = d.icode
WHERE c.qty IS NOT NULL AND c.sum_price IS NOT NULL AND d.unitprice IS NOT NULL
  AND c.sum_price <> c.qty * d.unitprice
