WITH entries AS (
    SELECT userid, min(ts) AS entry FROM plays WHERE level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid
), later AS (
    SELECT userid, ts, page FROM app_log JOIN entries USING (userid) WHERE ts <= entry + 2592000000
), adverts AS (
    SELECT *, (SELECT min(ts) FROM later l WHERE l.userid = e.userid AND page = 'Advert' AND ts > entry) AS advert
    FROM entries e
), offers AS (
    SELECT *, (SELECT min(ts) FROM later l WHERE l.userid = a.userid AND page = 'UpgradeOffer' AND ts > advert) AS offer
    FROM adverts a
), upgrades AS (
    SELECT *, (SELECT min(ts) FROM later l WHERE l.userid = o.userid AND page = 'UpgradeDone' AND ts > offer) AS done
    FROM offers o
)
SELECT date_trunc('week', make_timestamp(entry * 1000))::DATE AS entry_week, count(*) AS entered,
    count(advert) AS saw_advert, count(offer) AS saw_offer, count(done) AS upgraded,
    avg((done - entry) / 3600000) AS mean_hours_to_upgrade
FROM upgrades GROUP BY 1
