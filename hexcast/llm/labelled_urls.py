"""URLs labelled by hand, from which the URL model is trained: 1 to block, 0 to keep.  All of them are invented."""

_BLOCK = """
http://casino-bonus.example/slots/free-spins
https://www.best-casino.example/play/poker/win
http://online-poker.example/en/bonus/1200
https://betting-tips.example/odds/today
https://m.sportbets.example/bet/live
http://jackpot-city.example/roulette/17
https://cheap-pills.example/buy/viagra
http://pharmacy-discount.example/cialis/order
https://www.meds-no-prescription.example/pills/331
http://xxx-videos.example/watch/8812
https://hot-sex-cams.example/live/girls
http://free-porn.example/de/video/21
https://adult-dating.example/join/now
http://nude-pics.example/gallery/3.html
https://spam-links.example/page/1
http://www.spam-blog.example/en/77
https://link-farm.example/links/994
http://seo-farm.example/backlinks/buy
https://content-farm.example/article/55812
http://spamdexing.example/keywords/list
https://buy-backlinks.example/cheap/seo
http://ads.tracker.example/click/9921
https://adserver.example/banner/468x60
http://pixel.ad-track.example/track/1.gif
https://click.popunder.example/redirect/77
http://affiliate-offers.example/offer/991
https://free-download-crack.example/keygen/office
http://warez.example/full-version/crack/serial
https://torrent-movies.example/download/hd
http://serial-keys.example/windows/activator
https://malware-scan.example/alert/virus-found
http://your-pc-infected.example/fix/now.exe
https://secure-login-verify.example/account/update/password
http://paypa1-support.example/signin/confirm
https://bank-verify.example/login/secure/id
http://win-free-iphone.example/claim/prize
https://lottery-winner.example/claim/money
http://get-rich-quick.example/money/fast
https://crypto-doubler.example/invest/profit
http://payday-loans.example/apply/instant
https://fast-cash-loan.example/credit/no-check
http://replica-watches.example/buy/rolex
https://cheap-handbags.example/outlet/sale
http://essay-writing-service.example/order/cheap
https://weight-loss-miracle.example/diet/pills
http://spam.example/offer/free
https://www.spammer.example/fr/12.html
http://junk-offers.example/deal/99
https://clickbait.example/you-wont-believe/11
http://popup-ads.example/ads/show
http://casino.example.com/en/381
https://www.royal-casino.example.com/de/9902
https://casino-online.example.org/fr/41.html
http://m.casinos.example.org/es/7715/
https://win-money.example.com/en/5021
http://big-win.example.org/de/33
https://bets-online.example.com/fr/810
http://www.live-bets.example.org/en/2/
https://pills-online.example.com/es/114
http://diet-pills.example.org/en/6650.html
https://www.cheap-loans.example.com/en/73
http://cheap-meds.example.org/fr/920
https://spam-site.example.com/de/1007
http://email-spam.example.org/en/88120
https://link-farm.example.com/es/52/
http://click-farm.example.org/en/409
https://track-clicks.example.com/fr/3
http://ads.example.com/en/7781
https://www.pop-ads.example.org/de/614
http://banner-ads.example.com/es/90.html
https://free-spins.example.com/en/12
http://free-money.example.org/fr/5580
https://porn.example.com/en/43
http://www.sex-chat.example.org/de/291
https://xxx.example.com/es/8
http://warez-crack.example.org/en/7029
https://phishing-login.example.com/fr/16
http://hot-deals-spam.example.com/en/550
https://adult-videos.example.org/es/3301
http://poker-bonus.example.com/de/18.html
"""

_KEEP = """
https://www.valley-news.example/en/1204
http://news.harbour.example/2020/05/bridge-reopens.html
https://blog.gardener.example/tomatoes/pruning
http://ahorn.example/de/4411
https://www.lakeside.example/es/302.html
https://m.terrin.example/fr/98
http://tholen.example/en/20114
https://blog.thandor.example/en/317
https://www.rethin.example/de/5502
http://m.inthor.example/es/71.html
https://enther.example/fr/1933/
http://onthes.example/en/6/
https://docs.compiler.example/guide/install
http://wiki.rivers.example/wiki/Delta
https://library.example/books/history/12
http://museum.example/collection/item/331
https://www.university.example/physics/lectures/3
http://school.example/timetable/summer
https://cooking.example/recipes/bread
http://www.weather.example/forecast/north
https://science.example/articles/2019/whales
http://journal.example/issue/4/paper/17
https://gov.example/forms/passport
http://city-council.example/minutes/2021-03
https://forum.cycling.example/thread/2211
http://blog.sailing.example/en/knots
https://travel.example/guides/mountains
http://railway.example/history/steam
https://www.orchestra.example/concerts/spring
http://theatre.example/plays/archive
https://health.example/topics/sleep
http://hospital.example/departments/eyes
https://kernel.example/doc/scheduler.html
http://math.example/notes/algebra.html
https://www.bakery.example/about
http://village.example/fr/histoire
https://zeitung.example/de/politik/8821
http://periodico.example/es/cultura/119
https://journal-ouest.example/fr/regions/45
http://magazine.example/en/essays/the-long-winter
https://archive.example/letters/1890
http://birds.example/species/heron
https://astronomy.example/moon/phases
http://www.carpentry.example/joints/dovetail
https://podcast.example/episodes/88
http://translations.example/poems/3
https://farmers-market.example/stalls/apples
http://photo-club.example/gallery/lighthouse
https://chess.example/openings/french
http://language.example/grammar/verbs
http://harbour.example.com/en/381
https://www.royal-museum.example.com/de/9902
https://garden-online.example.org/fr/41.html
http://m.castle.example.org/es/7715/
https://winter-notes.example.com/en/5021
http://big-lake.example.org/de/33
https://better-bread.example.com/fr/810
http://www.live-music.example.org/en/2/
https://pillars.example.com/es/114
http://spanish-letters.example.org/en/6650.html
https://www.chapel.example.com/en/73
http://medieval.example.org/fr/920
https://mountain-site.example.com/de/1007
http://email-guide.example.org/en/88120
https://orchard-farm.example.com/es/52/
http://clock-maker.example.org/en/409
https://train-tracks.example.com/fr/3
http://roads.example.com/en/7781
https://www.poplar.example.org/de/614
http://lantern.example.com/es/90.html
https://freedom-press.example.com/en/12
http://monastery.example.org/fr/5580
https://portraits.example.com/en/43
http://www.essex-history.example.org/de/291
https://thather.example.com/es/8
http://m.renthes.example.org/en/7029
https://fishing.example.com/fr/16
http://blog.onder.example.com/en/550
https://www.athine.example.org/es/3301
http://erthon.example.com/de/18.html
"""

LABELLED_URLS = [(url, 1) for url in _BLOCK.split()] + [(url, 0) for url in _KEEP.split()]
