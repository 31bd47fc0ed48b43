-- The part of each message that lies between the vendor's name and the company's.
SELECT dt, company, vendor_code, gmv_rides <> 0 OR gmv_pass <> 0 AS is_active, replace(format('</b>
<b>{}</b>

GMV Total: <b>{:,.0f} руб</b>
⟶ GMV MinutePass: <b>{:,.0f} руб</b>
⟶ GMV Rides: <b>{:,.0f} руб</b>
    ⤷ Cash: <b>{:,.0f} руб</b>
    ⤷ PaidBonus: <b>{:,.0f} руб</b>
    ⤷ FreeBonus: <b>{:,.0f} руб</b>
Rides: <b>{:,}</b>
Общий парк: <b>{:,}</b>
Операционный парк: <b>{:,}</b>
Доступный парк: <b>{:,}</b>
Платных поездок на самокат (от опер парка): <b>{:,.2f}</b>
GMV на 1 самокат (от опер парка): <b>{:,.2f}</b>
Платных поездок на активного пользователя: <b>{:,.2f}</b>
Доступность (от опер парка): <b>{:,.2f}%</b>

', dt::VARCHAR, gmv_total::DOUBLE, gmv_pass::DOUBLE, gmv_rides::DOUBLE, cash::DOUBLE, paid_bonus::DOUBLE,
    free_bonus::DOUBLE, paid_rides, fleet_total, fleet_work, fleet_avail, coalesce(rides_by_oper, 0),
    coalesce(gmv_by_oper, 0), coalesce(rides_by_user, 0), coalesce(avail_by_oper * 100, 0)), ',', ' ') AS body
FROM $partner_kpis
