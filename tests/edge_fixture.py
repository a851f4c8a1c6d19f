"""A hand-made raw export that covers the cleaning and report edge cases.

The rows are made up for the tests. They cover: both sides of each hour and
rating boundary, an unpadded date, a duplicate row, a price without '$', null
time and rating, the century pivot (68 -> 2068, 69 -> 1969), a zero price, a
null margin, a null date, a branch with no ratings, a tie on revenue, and two
rows dropped for a missing price or quantity (one with a date that would not
parse, which must not fail the job because the row is dropped).
"""

from __future__ import annotations

EDGE_CSV = """invoice_id,Branch,City,category,unit_price,quantity,date,time,payment_method,rating,profit_margin
1,B01,Alder,Food,$10.00,2,05/01/19,11:59:59,Cash,5.9,0.50
2,B01,Alder,Home,$20.00,1,06/01/19,12:00:00,Ewallet,6.0,0.25
3,B02,Alder,Food,$5.00,8,31/01/19,16:59:59,Cash,7.9,0.375
4,B03,Birch,Home,$100.00,1,1/2/19,17:00:00,Credit card,8.0,0.10
5,B03,Birch,Toys,7.50,4,01/02/19,,Cash,,0.20
5,B03,Birch,Toys,7.50,4,01/02/19,,Cash,,0.20
6,B04,Alder,Free,$0.00,3,31/12/68,9:05:00,Ewallet,4.0,0.30
7,B04,Alder,Food,$10.01,1,01/01/69,08:00:00,Cash,4.25,
8,B05,Cedar,Home,$2.00,1,,10:00:00,Cash,,0.50
9,B06,Cedar,Food,,2,not-a-date,10:00:00,Cash,7.0,0.30
10,B06,Cedar,Food,$3.00,NA,05/01/19,10:00:00,Cash,7.0,0.30
"""


def write_edge_csv(folder: str, text: str = EDGE_CSV) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path
